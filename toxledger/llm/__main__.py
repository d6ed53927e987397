"""Command-line interface to run a corpus job, or to build or audit a corpus manifest."""

import argparse

from toxledger.llm.manifest import build_manifest, open_manifest
from toxledger.llm.privacy.pseudonyms import require_key
from toxledger.llm.queries import JOBS, pseudonymized_texts
from toxledger.session import get_session
from toxledger.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an audit finds a mismatch."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m toxledger.llm", description=__doc__
    )
    parser.add_argument("job", choices=[*jobs, "manifest", "audit"])
    parser.add_argument(
        "data_dir", help="the folder with documents, pages, embeddings, benchmark"
    )
    parser.add_argument(
        "folder", help="a new folder for the result; for an audit, the manifest"
    )
    parser.add_argument(
        "--trial-key", action="store_true", help="allow the public pseudonym key"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    if jobs.get(args.job) is pseudonymized_texts and not args.trial_key:
        require_key(spark)
    if args.job in jobs:
        jobs[args.job](spark, args.data_dir).write.parquet(args.folder)
        return 0

    docs = read_table(spark, args.data_dir, "documents")
    if args.job == "manifest":
        print(build_manifest(docs, args.folder).root)
        return 0
    manifest = open_manifest(spark, args.folder)
    failed_count = manifest.audit(docs).where("NOT verified").count()
    unlisted_count = manifest.unlisted(docs).count()
    print(
        f"{failed_count} listed rows are changed or missing, and {unlisted_count} rows are not listed"
    )
    return int(failed_count + unlisted_count > 0)


if __name__ == "__main__":
    raise SystemExit(main())
