"""Validate the registry and patent sources and quarantine records that are invalid for matching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.names import validate_patents, validate_registry
from namelink.sources.tables import require_columns


@dataclass(frozen=True)
class ValidationResult:
    """A source's `accepted` and `rejected` rows. Rejected rows have a `reason` and are read back from quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_records(
    registry: DataFrame, patents: DataFrame, folder: str
) -> tuple[ValidationResult, ValidationResult]:
    """Validate both sources and write their invalid rows to new `registry` and `patents` subfolders of `folder`."""
    require_columns(registry, "company_id bigint, company_name string", "registry")
    require_columns(
        patents,
        "patent_id bigint, chr_assigneetype string, chr_assignee string",
        "patent table",
    )
    validated = {
        "registry": validate_registry(registry),
        "patents": validate_patents(patents),
    }
    return tuple(
        _quarantine_rejected_rows(rows, f"{folder}/{source}")
        for source, rows in validated.items()
    )


def count_rejections(
    registry: ValidationResult, patents: ValidationResult
) -> DataFrame:
    """Count the quarantined rows, returning (source_name, record_id, reason, n_rows)."""
    return (
        registry.rejected.selectExpr(
            "'registry' AS source_name", "company_id AS record_id", "reason"
        )
        .union(patents.rejected.selectExpr("'patents'", "patent_id", "reason"))
        .groupBy("source_name", "record_id", "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def _quarantine_rejected_rows(validated: DataFrame, path: str) -> ValidationResult:
    validated.filter("reason IS NOT NULL").write.parquet(path)
    rejected = validated.sparkSession.read.schema(validated.schema).parquet(path)
    return ValidationResult(validated.filter("reason IS NULL").drop("reason"), rejected)
