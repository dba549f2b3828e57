"""End-to-end pipeline from service responses to data volumes per city."""

from pyspark.sql import DataFrame

from vanehouse.operators.volumes import city_coverage
from vanehouse.plans.ingestion import ingest_responses
from vanehouse.plans.loading import load_documents
from vanehouse.sources.lake import Lake
from vanehouse.sources.warehouse import Warehouse


def ingest_and_load(
    responses: DataFrame, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Ingest ``responses``, load the lake into the warehouse, and summarize the facts per city."""
    ingest_responses(responses, lake)
    load_documents(warehouse, lake.documents())
    return city_coverage(warehouse.facts.read(), warehouse.cities.read())
