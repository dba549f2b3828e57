"""Validate, parse and profile forecast API responses, and convert them to lake documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode_outer,
    from_json,
    inline,
    json_object_keys,
    lit,
    lower,
    lpad,
    map_entries,
    map_filter,
    map_from_arrays,
    max_by,
    md5,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from vanehouse.functions import json_text
from vanehouse.functions.times import epoch_microseconds
from vanehouse.operators.flatten import hourly_list
from vanehouse.schemas import (
    INGESTED_DOCUMENTS,
    REQUESTED_VARIABLES,
    STRING,
    payload_schema,
)


def error_kind() -> Column:
    """Classify a response's error as no_answer, http or json, or null on success."""
    status = col("status_code")
    return (
        when(status.isNull(), "no_answer")
        .when(status >= 400, "http")
        .when(~json_text.is_json_object(col("body")), "json")
    )


def successes(responses: DataFrame) -> DataFrame:
    """Return responses whose status is below 400 and whose body is a JSON object."""
    return responses.where(error_kind().isNull())


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``error_kind`` to each response and drop its body."""
    return responses.withColumn("error_kind", error_kind()).drop("body")


def failures(response_outcomes: DataFrame) -> DataFrame:
    """Filter the output of ``classify_responses`` to failures, which produce no document."""
    return response_outcomes.where(col("error_kind").isNotNull())


def with_payload(
    responses: DataFrame, variables: tuple[str, ...] = REQUESTED_VARIABLES
) -> DataFrame:
    """Parse ``body``, which must be a JSON object or null, into a typed ``payload`` column.

    Nearly all bodies match the schema and are parsed once. A schema mismatch, such as a string in a
    numeric array, falls back to a slower, lenient parser that discards only the invalid value.
    """
    schema = payload_schema(variables)
    strict = from_json(
        "body",
        StructType([*schema, StructField("_misfit", STRING)]),
        {**json_text.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"},
    )
    payload = when(
        col("_direct._misfit").isNull(), col("_direct").dropFields("_misfit")
    ).otherwise(json_text.parse_json_lenient(col("body"), schema))
    return (
        responses.withColumn("_direct", strict)
        .withColumn("payload", payload)
        .drop("_direct")
    )


def wrap_envelope(responses: DataFrame) -> DataFrame:
    """Build one lake document per successful response."""
    return to_lake_documents(successes(responses))


def to_lake_documents(successful_responses: DataFrame) -> DataFrame:
    """Convert already validated responses to lake documents.

    ``doc_id`` is deterministic, so a retried task produces the same ids. It starts with the padded
    response id, so documents sort in response order, which is used to resolve conflicting records
    in the warehouse.
    """
    run_key = concat_ws(
        "/", "dag_run_id", "try_number", epoch_microseconds(col("fetched_at"))
    )
    unsigned_id = col("response_id").bitwiseXOR(lit(-(2**63)))
    doc_id = concat(lower(lpad(F.hex(unsigned_id), 16, "0")), lit("-"), md5(run_key))
    return (
        with_payload(successful_responses)
        .withColumns(
            {
                "doc_id": doc_id,
                "doc_timestamp": col("fetched_at"),
                "ingestion_timestamp": col("fetched_at"),
            }
        )
        .select(*INGESTED_DOCUMENTS.names)
    )


def summarize_runs(response_outcomes: DataFrame) -> DataFrame:
    """Count successes and errors per DAG run and attempt.

    An attempt fails if no city succeeded. A run fails if its last attempt failed.
    """
    attempts = response_outcomes.groupBy("dag_run_id", "try_number").agg(
        (count("*") - count("error_kind")).alias("success_count"),
        count("error_kind").alias("error_count"),
        count("*").alias("total_cities"),
    )
    last_try_failed = max_by("try_failed", "try_number").over(
        Window.partitionBy("dag_run_id")
    )
    return attempts.withColumn("try_failed", col("success_count") == 0).withColumn(
        "run_failed", last_try_failed
    )


def profile_payloads(responses: DataFrame) -> DataFrame:
    """Check whether each response is an HTTP 200 with a JSON object, and profile its payload."""
    is_reachable = col("status_code").eqNullSafe(200) & json_text.is_json_object(
        col("body")
    )
    validated = responses.withColumn("reachable", is_reachable).withColumn(
        "body", when(col("reachable"), col("body"))
    )
    keys = json_object_keys(from_json("body", "hourly string")["hourly"])
    variables = when(
        col("payload.hourly").isNotNull(), sort_array(array_distinct(keys))
    )
    return (
        with_payload(validated, variables=())
        .withColumn("variables", variables)
        .select(
            "response_id",
            "reachable",
            "payload.latitude",
            "payload.longitude",
            "payload.timezone",
            "payload.elevation",
            array_size("variables").alias("n_variables"),
            array_join("variables", ",").alias("variable_names"),
            array_size(hourly_list("time")).alias("n_timestamps"),
        )
    )


def profile_variables(responses: DataFrame) -> DataFrame:
    """Compute the counts, minimum and maximum of each requested variable per response.

    A response with none of the variables yields one row with null statistics.
    """
    validated = responses.withColumn("error_kind", error_kind()).withColumn(
        "body", when(col("error_kind").isNull(), col("body"))
    )
    arrays_by_variable = map_from_arrays(
        lit(list(REQUESTED_VARIABLES)), array(*map(hourly_list, REQUESTED_VARIABLES))
    )
    present = map_filter(arrays_by_variable, lambda name, entries: entries.isNotNull())
    return (
        with_payload(validated)
        .select(
            "response_id", "error_kind", explode_outer(present).alias("name", "entries")
        )
        .select(
            "response_id",
            col("name").alias("variable_name"),
            "error_kind",
            array_size("entries").alias("n_entries"),
            array_size(array_compact("entries")).alias("n_numbers"),
            array_min("entries").alias("min_value"),
            array_max("entries").alias("max_value"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report top-level and ``hourly`` keys by JSON type, with counts and first/last seen times."""

    def describe_keys(members: Column, parent_key: str) -> Column:
        return transform(
            map_entries(members),
            lambda entry: struct(
                lit(parent_key).alias("parent_key"),
                json_text.untag(entry["key"]).alias("key_name"),
                json_text.json_type(entry["value"]).alias("json_type"),
            ),
        )

    root = json_text.parse_tagged_object(json_text.tag_strings(col("body")))
    hourly = json_text.parse_tagged_object(json_text.member(col("root"), "hourly"))
    keys = array_union(
        describe_keys(col("root"), "root"),
        coalesce(describe_keys(hourly, "hourly"), array()),
    )
    return (
        successes(responses)
        .select("fetched_at", root.alias("root"))
        .select("fetched_at", inline(keys))
        .groupBy("parent_key", "key_name", "json_type")
        .agg(
            count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
