"""Data quality audits that report invalid data and the records a load would drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from vanehouse.operators import audits, cities, constraints, promotion
from vanehouse.operators.flatten import project_documents
from vanehouse.operators.rows import union_all
from vanehouse.schemas import STAGING_KEY
from vanehouse.sources.dataset import TABLES, Dataset


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staging constraint violation in the lake's hourly records."""
    return constraints.constraint_violations(Dataset(spark, data_dir).read("documents"))


def document_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any defects that cause a document to yield fewer records than monitoring expects."""
    return audits.document_defects(Dataset(spark, data_dir).read("documents"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys that are duplicated in the lake or in staging."""
    dataset = Dataset(spark, data_dir)
    documents = project_documents(dataset.read("documents"))
    return _union_findings(
        staging=audits.find_duplicate_keys(dataset.read("staging"), STAGING_KEY),
        documents=audits.find_duplicate_keys(
            documents, ["city_name", "ingestion_time"]
        ),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city names in the config, lake and staging that are missing from the dimension."""
    dataset = Dataset(spark, data_dir)

    def find_orphans(table: str, *aggregates: Column) -> DataFrame:
        df = dataset.read(table).withColumnRenamed("city", "city_name")
        return audits.find_orphan_keys(
            df, dataset.read("cities"), "city_name", *aggregates
        )

    dropped_count = count_if(col("processed")).alias("lost_rows")
    pending_count = count_if(~col("processed")).alias("pending_rows")
    return _union_findings(
        staging=find_orphans("staging", dropped_count, pending_count),
        documents=find_orphans("documents"),
        locations=find_orphans("locations"),
    )


def repair_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dimension city for each unmatched city name in the lake, where possible."""
    dataset = Dataset(spark, data_dir)
    return cities.propose_name_repairs(
        dataset.read("documents"), dataset.read("cities")
    )


def staging_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected outcome of the next promotion for each staging row."""
    dataset = Dataset(spark, data_dir)
    return promotion.staging_outcomes(
        *map(dataset.read, ("staging", "facts", "cities"))
    )


def discarded_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the next promotion will discard because their key already exists."""
    dataset = Dataset(spark, data_dir)
    return promotion.discarded_conflicts(
        *map(dataset.read, ("staging", "facts", "cities"))
    )


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the lake for each fetch."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile(*map(dataset.read, ("documents", "facts", "cities")))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physically implausible values in the fact table, with their source documents."""
    return audits.implausible_readings(Dataset(spark, data_dir).read("facts"))


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configured locations that conflict with each other or with the city dimension."""
    dataset = Dataset(spark, data_dir)
    return audits.location_conflicts(dataset.read("locations"), dataset.read("cities"))


def _union_findings(**findings: DataFrame) -> DataFrame:
    return union_all(
        df.select(lit(TABLES[table][0]).alias("table_name"), "*")
        for table, df in findings.items()
    )
