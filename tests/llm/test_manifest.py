"""Test Merkle manifests against a pure-Python reference. All documents are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import isnull, lit

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import NO_COALESCE_CONF, make_df, rows, settings
from toxledger.llm.__main__ import main
from toxledger.llm.manifest import build_manifest, open_manifest
from toxledger.llm.queries import build_audit_report

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(docs: list[tuple], fanout: int = 16) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (source, id, leaf, subroot, proof) tuple for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda row: row[1])
    ]
    subtrees = [tree([leaf(row) for row in group], fanout) for group in source_groups]
    root, source_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return root, [
        (row[1], row[0], leaf(row), subroot, leaf_proof + source_proof)
        for group, (subroot, leaf_proofs), source_proof in zip(
            source_groups, subtrees, source_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(2)
    sizes = {
        "hot": 300,
        "full": 256,
        "one more": 17,
        None: 16,
        "": 2,
        "￥": 1,
        "😀": 1,
        "Z": 33,
    }
    sizes |= {f"small{i}": 1 + i % 3 for i in range(9)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-(2**40), 2**40), len(sources))
    texts = [*EDGE_CASE_TEXTS, "-", "1:a", "Mixed Case"]
    return [
        (doc_id, source, rng.choice([None, "", "en"]), rng.choice([None, -1, 7]), text)
        for doc_id, source, text in zip(ids, sources, rng.choices(texts, k=len(ids)))
    ]


@pytest.mark.parametrize("fanout", [16, 3])
def test_trees_and_proofs_match_reference(spark, docs, tmp_path, fanout):
    long_doc = (5, "hot", None, None, prose(random.Random(1), 200_000))
    edge_case_docs = [
        *docs,
        *docs[:3],
        long_doc,
        (5, "hot", None, None, "same id"),
        *[(None,) * 5] * 40,
    ]
    colliding_columns = dict.fromkeys(
        "tree key digest position copy proof run".split(), lit("x")
    )
    with settings(spark, NO_COALESCE_CONF):
        build_manifest(
            make_df(spark, SCHEMA, edge_case_docs).withColumns(colliding_columns),
            tmp_path,
            fanout=fanout,
        )
    manifest, (root, expected) = open_manifest(spark, tmp_path), reference_manifest(
        edge_case_docs, fanout
    )
    actual = [
        (*row[:4], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert manifest.root == root
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_audit_report_recomputes_root_from_current_rows(spark, docs):
    current_docs = [(*row[:4], row[4] and row[4].lower()) for row in docs]
    (root, entries), current_leaves = reference_manifest(docs), {
        row[0]: leaf(row) for row in current_docs
    }
    expected = []
    for _, doc_id, leaf_hash, subroot, proof in entries:
        computed_root = current_leaves[doc_id]
        for left_siblings, right_siblings in proof:
            computed_root = digest(left_siblings, computed_root, right_siblings)
        proof_digest = digest(*(siblings for step in proof for siblings in step))
        expected.append(
            (
                doc_id,
                leaf_hash,
                subroot,
                root,
                proof_digest,
                computed_root,
                computed_root == root,
            )
        )
    assert {row[-1] for row in expected} == {False, True}
    report_df = build_audit_report(
        make_df(spark, SCHEMA, docs), make_df(spark, SCHEMA, current_docs)
    )
    assert rows(report_df) == sorted(expected)


def test_audit_detects_changed_missing_and_added_rows(spark):
    def make_docs_df(*records: tuple):
        return make_df(spark, "doc_id long, text string", records).withColumn(
            "source", lit("web")
        )

    released_df = make_docs_df(
        (1, "same"), (2, ""), (3, "lost"), (4, "twin a"), (4, "twin b"), (None, "x")
    )
    current_df = make_docs_df(
        (1, "same"), (2, None), (4, "twin a"), (4, "twin c"), (5, "new"), (None, "x")
    )
    manifest = build_manifest(released_df, fields=["doc_id", "text"])
    audit_df = manifest.audit(current_df).select(
        "doc_id", "verified", isnull("folded_root")
    )
    assert rows(audit_df) == [
        (None, True, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (4, False, False),
        (4, True, False),
    ]
    assert rows(manifest.unlisted(current_df).select("doc_id")) == [(2,), (4,), (5,)]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, docs):
    single_row_df = make_df(spark, SCHEMA, docs[:1])
    leaf_hash = leaf(docs[0])
    assert rows(build_audit_report(single_row_df, single_row_df)) == [
        (docs[0][0], leaf_hash, leaf_hash, leaf_hash, digest(), leaf_hash, True)
    ]
    empty_manifest = build_manifest(single_row_df.limit(0))
    assert empty_manifest.root is None and empty_manifest.audit(single_row_df).isEmpty()


def test_cli_builds_manifest_audits_and_refuses_to_overwrite(
    spark, docs, tmp_path, capsys
):
    for name, records in {"released": docs[:3], "held": docs[1:3]}.items():
        make_df(spark, SCHEMA, records).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    released_dir, current_dir, manifest_dir = (
        f"{tmp_path}/{name}" for name in ("released", "held", "manifest")
    )
    assert main(["manifest", released_dir, manifest_dir]) == 0
    assert reference_manifest(docs[:3])[0] in capsys.readouterr().out
    assert (
        main(["audit", released_dir, manifest_dir]),
        main(["audit", current_dir, manifest_dir]),
    ) == (0, 1)
    with pytest.raises(FileExistsError):
        main(["manifest", current_dir, manifest_dir])
