"""The wide audit report, which shows each conflicting tax ID's registry records side by side.

The format puts all records of a tax ID on one line and pads every line to the largest group, so line and header
lengths are unbounded. Neither is ever assembled in memory: each is a sequence of short *fragments* of whole fields,
which Spark sorts and writes sequentially, each followed by a delimiter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from claimtally import filesystem
from claimtally.operators import registry
from claimtally.operators.ranking import range_partition_and_sort
from claimtally.operators.registry import AUDITED_ATTRIBUTES
from claimtally.sinks.reports import BYTE_ORDER_MARK, escape_csv_field

_FIELDS_PER_FILE = 9_000_000
_PLACES_PER_FRAGMENT = 1024


class ConflictReport:
    """``conflicting`` has one row per report record, with its target ``file``; ``width`` is the largest group size."""

    def __init__(self, companies: DataFrame, conflicting: DataFrame, width: int):
        self.companies = companies
        self.conflicting = conflicting
        self.width = width
        fragments = (
            self._cells()
            .unionByName(self._frames(), allowMissingColumns=True)
            .repartition("file")
        )
        self.fragments = fragments.sortWithinPartitions(
            "file", "CNPJ", "place", "registry_row"
        ).select("file", "text")

    def _cells(self) -> DataFrame:
        """Build one fragment per registry row. Their ``place`` is null, so they sort first within their line."""
        text = concat_ws(
            ";", *(escape_csv_field(col(name)) for name in AUDITED_ATTRIBUTES)
        )
        records = registry.tag_conflicting_records(self.companies, self.conflicting)
        return records.select("file", "CNPJ", "registry_row", text.alias("text"))

    def _frames(self) -> DataFrame:
        """Build the structural fragments: header names, record padding and line endings.

        A line break has no delimiter, so each line ending includes the first field of the next line. A header is the
        line with an empty key, and file 0 has one even if there are no records.
        """
        first_file = self.companies.sparkSession.range(1, numPartitions=1)
        headers = first_file.union(
            self.conflicting.filter("opens_file AND file > 0").select("file")
        ).selectExpr(
            "id AS file",
            "'' AS CNPJ",
            "0L AS first_place",
            "'Colunas_Inconsistentes;Total_Registros' AS closing",
        )
        records = self.conflicting.selectExpr(
            "file",
            "CNPJ",
            "Total_Registros + 1",
            "Colunas_Inconsistentes || ';' || Total_Registros",
        )
        lines = headers.union(records).selectExpr(
            "*",
            r"closing || '\n' || lead(CNPJ, 1, '') OVER (PARTITION BY file ORDER BY CNPJ) AS ending",
        )
        width, step = self.width, _PLACES_PER_FRAGMENT
        header_sql = " || ';' || ".join(
            f"'{name}_Registro' || n" for name in AUDITED_ATTRIBUTES
        )
        padding = ";" * (len(AUDITED_ATTRIBUTES) - 1)
        fields_sql = f"CASE WHEN CNPJ != '' THEN '{padding}' WHEN n > 0 THEN {header_sql} ELSE '{BYTE_ORDER_MARK}CNPJ' END"
        fragment_sql = f"array_join(transform(sequence(place, least(place + {step - 1}, {width})), n -> {fields_sql}), ';')"
        return lines.selectExpr(
            "*", f"explode(sequence(first_place, {width + step}, {step})) AS place"
        ).selectExpr(
            "file",
            "CNPJ",
            "place",
            f"if(place > {width}, ending, {fragment_sql}) AS text",
        )

    def write(self, staging_dir: str) -> list[str]:
        """Write the report to a new directory, strip each file's trailing delimiter and return the paths in order."""
        spark = self.companies.sparkSession
        self.fragments.write.partitionBy("file").text(staging_dir, lineSep=";")
        partitions = sorted(
            filesystem.list_names(spark, staging_dir, "file=*"),
            key=lambda name: (len(name), name),
        )
        folders = (f"{staging_dir}/{name}" for name in partitions)
        files = [
            f"{folder}/{name}"
            for folder in folders
            for name in filesystem.list_names(spark, folder, "part-*")
        ]
        return [filesystem.truncate_last_byte(spark, file) for file in files]

    def emptied(self) -> "ConflictReport":
        """Return a copy of the report with the same header and no records."""
        return ConflictReport(self.companies, self.conflicting.limit(0), self.width)


def conflict_report(companies: DataFrame) -> ConflictReport:
    """Build a report with one record per conflicting tax ID, wide enough that no group is truncated."""
    conflicts = range_partition_and_sort(registry.find_conflicts(companies), ["CNPJ"])
    width = conflicts.agg(F.max("Total_Registros")).first()[0] or 0
    records_per_file = max(
        1, _FIELDS_PER_FILE // (len(AUDITED_ATTRIBUTES) * (width + 1))
    )
    # The low 33 bits of the sequence number hold the row's index within its partition.
    offset_sql = f"_seq % {1 << 33} % {records_per_file}"
    with_file_ids = conflicts.selectExpr(
        "*", f"_seq - {offset_sql} AS file", f"{offset_sql} = 0 AS opens_file"
    )
    return ConflictReport(companies, with_file_ids.drop("_slice", "_seq"), width)
