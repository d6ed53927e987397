"""Access to an export's raw tables and the cleaned views that jobs use as input."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from toxledger.clinical import drugs, events, studies
from toxledger.clinical.organs import OrganRules
from toxledger.concurrency import run_concurrently
from toxledger.sources import filesystem
from toxledger.sources.fields import RELATION_FIELDS, resolve_columns
from toxledger.sources.tables import (
    ORGAN_RULES_TABLE,
    PUBLICATIONS_TABLE,
    read_table,
    table_path,
    with_row_order,
)


class TrialData:
    """Lazy loader for the tables in ``folder``. A job requires only the tables it reads.

    Multiple exports can share a directory if each uses its own table name ``prefix``.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        self.spark = spark
        self.folder = str(folder)
        self._prefix = prefix
        self._stored: dict[str, DataFrame] = {}
        self._ordered: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists, recovering an interrupted publish if needed."""
        return filesystem.recover_interrupted_publish(
            self.spark, table_path(self.folder, self._prefix + name)
        )

    def stored(self, name: str) -> DataFrame:
        """Return a raw table exactly as stored."""
        if name not in self._stored:
            self._stored[name] = read_table(
                self.spark, self.folder, self._prefix + name
            )
        return self._stored[name]

    def open(self, *names: str) -> None:
        """Open the given tables concurrently, raising if any is missing."""
        run_concurrently(self.spark, *(partial(self.stored, name) for name in names))

    def landed_tables(self) -> list[str]:
        """List the ingested tables (files or directories), except the user-supplied organ rules."""
        paths = filesystem.glob(
            self.spark, table_path(self.folder, f"{self._prefix}[^._]*")
        )
        names = (path.rpartition("/")[2].removesuffix(".parquet") for path in paths)
        return [
            name.removeprefix(self._prefix)
            for name in names
            if name != ORGAN_RULES_TABLE
        ]

    def size(self, *names: str) -> int:
        """Return the total storage size of the given tables in bytes."""
        paths = (table_path(self.folder, self._prefix + name) for name in names)
        return sum(filesystem.size(self.spark, path) for path in paths)

    def raw(self, name: str) -> DataFrame:
        """Return a raw table with its source row order in ``row_no``."""
        if name not in self._ordered:
            self._ordered[name] = with_row_order(self.stored(name))
        return self._ordered[name]

    @cached_property
    def second_export(self) -> "TrialData":
        """The secondary export in the same directory, with table names prefixed by ``alt_``."""
        return TrialData(self.spark, self.folder, prefix="alt_")

    @cached_property
    def drugs(self) -> DataFrame:
        """Cleaned drug rows, excluding placebo and unnamed entries."""
        return drugs.clean_drugs(self.raw("drugs"))

    @cached_property
    def drug_studies(self) -> DataFrame:
        """Distinct (``drug_name``, ``study_id``) pairs."""
        return drugs.drug_studies(self.drugs)

    @cached_property
    def events(self) -> DataFrame:
        """All cleaned adverse event rows."""
        return events.clean_events(self.raw("adverse_events"))

    @cached_property
    def study_records(self) -> DataFrame:
        """All cleaned registry records. A study may have more than one."""
        return studies.clean_studies(self.raw("studies"))

    @cached_property
    def studies(self) -> DataFrame:
        """Cleaned registry records, deduplicated to the first record per study."""
        return studies.get_first_records(self.study_records).drop("row_no")

    @cached_property
    def conditions(self) -> DataFrame:
        """The indications listed for each study."""
        return studies.collect_study_conditions(self.raw("conditions"))

    @cached_property
    def interventions(self) -> DataFrame:
        """The drug interventions listed for each study."""
        return studies.collect_study_interventions(self.raw("disposition"))

    @cached_property
    def dosage(self) -> DataFrame:
        """The parsed dosage of each study."""
        return studies.study_dosage(self.interventions)

    @cached_property
    def relations(self) -> DataFrame:
        """All links from a study to a document or to another study."""
        return resolve_columns(self.raw("relations"), RELATION_FIELDS)

    @cached_property
    def publications(self) -> DataFrame:
        """The first linked publication of each study."""
        return studies.get_first_publications(self.relations)

    @cached_property
    def publication_texts(self) -> DataFrame:
        """Publication ``text`` by ``pmid_or_doi``. Empty if the export lacks this optional table."""
        if self.has(PUBLICATIONS_TABLE):
            return self.raw(PUBLICATIONS_TABLE)
        return self.spark.createDataFrame(
            [], "row_no long, pmid_or_doi string, text string"
        )

    @cached_property
    def organ_rules(self) -> OrganRules:
        """The rules that map event names to organ systems."""
        return OrganRules(self.stored(ORGAN_RULES_TABLE))
