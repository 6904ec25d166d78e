"""Validate staged lines before loading them into the typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from casesift.errors import IntegrityError
from casesift.execution import materialize
from casesift.frames import union_all
from casesift.operators.flatten import cast_relation, find_failed_casts
from casesift.schemas import TEXT_RELATION_SCHEMAS
from casesift.sources.relations import (
    filter_relation_lines,
    parse_lines,
    parse_relation,
)


@dataclass(frozen=True)
class CheckedLines:
    """Staged lines and the row count per report id (`copies`), which is the only state the key checks need.

    A report is rejected if its id is null or duplicated. All duplicates are rejected, since there is no way to tell
    which one is correct. A child row is rejected if its non-null id has no accepted report.
    """

    lines: DataFrame
    copies: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "CheckedLines":
        """Prepare the key checks for a DataFrame with `table_name` and `line` columns."""
        ids = parse_lines(filter_relation_lines(lines, "reports"), "report_id").filter(
            col("report_id").isNotNull()
        )
        # Materialize as in `lookup_join`, so that a hot id, or the null id of malformed lines, is split across tasks.
        return cls(
            lines,
            materialize(ids.groupBy("report_id").agg(F.count("*").alias("copies"))),
        )

    def accepted_tables(self) -> dict[str, DataFrame]:
        """Return the accepted rows as the five typed tables."""
        validated = {
            name: self._with_reason(parse_relation(self.lines, name))
            for name in TEXT_RELATION_SCHEMAS
        }
        return {
            name: cast_relation(
                df.filter(col("reason").isNull()).select(
                    TEXT_RELATION_SCHEMAS[name].names
                )
            )
            for name, df in validated.items()
        }

    def verdicts(self) -> DataFrame:
        """Return every `line` with its `table_name` and rejection `reason`, which is null for accepted lines."""
        return self._with_reason(parse_lines(self.lines, "report_id")).select(
            "table_name", "reason", "line"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self.verdicts().filter(col("reason").isNotNull())

    def require_flawless(self) -> None:
        """Raise `IntegrityError` if any line would be rejected or any date fails to parse."""
        invalid_dates = find_failed_casts(
            parse_relation(self.lines, "reports"), "receive_date"
        )
        errors = union_all(
            [
                self.rejected(),
                invalid_dates.select("table_name", lit("bad_date").alias("reason")),
            ]
        )
        error_counts = errors.groupBy("table_name", "reason").count()
        if top_errors := error_counts.orderBy(
            desc("count"), "table_name", "reason"
        ).take(20):
            details = ", ".join(
                f"{count} x {reason} in {table}" for table, reason, count in top_errors
            )
            raise IntegrityError(f"strict load refused: {details}")

    def _with_reason(self, parsed: DataFrame) -> DataFrame:
        table = col("table_name")
        has_id = col("report_id").isNotNull()
        is_duplicate = col("copies") > 1
        reason = (
            when(~table.isin(*TEXT_RELATION_SCHEMAS), "unknown_table")
            .when(~col("well_formed"), "malformed_line")
            .when(
                table == "reports",
                when(~has_id, "null_id").when(is_duplicate, "repeated_id"),
            )
            .when(has_id & col("copies").isNull(), "missing_report")
            .when(is_duplicate, "rejected_report")
        )
        return parsed.join(self.copies, "report_id", "left").withColumn(
            "reason", reason
        )
