"""Harmonize adverse event names and codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when

from toxledger.functions.text import blank_to_null, strip
from toxledger.operators.joins import lookup
from toxledger.operators.rows import filter_without_pushdown
from toxledger.sources.scratch import materialize


def harmonized_codes(events: DataFrame) -> DataFrame:
    """Return each event row with its ``event_code``, ``code_source`` and ``preferred_name``.

    Name-code pairs are counted over the rows that report both. A missing code is imputed with the
    code that accounts for more than half of the name's coded rows. A code's ``preferred_name`` is
    its most frequent name, with ties broken alphabetically.
    """
    name = col("ae_name_clean")
    reported_code = col("own_code")
    inferred_code = col("inferred_code")
    clean_code = blank_to_null(strip(col("meddra_id"))).alias("own_code")
    rows = events.select("row_no", "study_id", name, clean_code)
    complete_rows = filter_without_pushdown(
        rows, reported_code.isNotNull() & (name != "")
    )
    pair_counts = materialize(complete_rows.groupBy(name, reported_code).count())

    majority_code = when(
        2 * F.max("count") > F.sum("count"), max_by(reported_code, "count")
    )
    code_by_name = pair_counts.groupBy(name).agg(majority_code.alias("inferred_code"))
    preferred_name = min_by(name, struct(-col("count"), name)).alias("preferred_name")
    name_by_code = pair_counts.groupBy(reported_code.alias("event_code")).agg(
        preferred_name
    )

    code_source = when(reported_code.isNotNull(), "reported").when(
        inferred_code.isNotNull(), "inferred"
    )
    coded_events = lookup(rows, code_by_name, "ae_name_clean").withColumns(
        {
            "event_code": coalesce(reported_code, inferred_code),
            "code_source": code_source,
        }
    )
    return lookup(
        coded_events.drop("own_code", "inferred_code"), name_by_code, "event_code"
    )
