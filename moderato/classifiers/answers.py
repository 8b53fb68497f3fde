"""Parsing of classifier service responses, shared by the live and replay classifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from moderato.functions import json_values, labels

# Fast path: most responses match this pattern and skip JSON parsing.
_SIMPLE_RESPONSE_PATTERN = (
    r'\A\{"prediction":[01],"processing_time_ms":(?:0|[1-9]\d*+)(?:\.\d++)?\}\z'
)


def parse_response(http_status: Column, body: Column) -> Column:
    """The struct (is_object, prediction, processing_time_ms), or null for a call that is to be retried.

    A call is retried if it has no status or an error status, or if its body is not valid JSON.
    """
    fast_path_response = _response_struct(
        lit(True),
        body.startswith('{"prediction":1').cast("int"),
        substring_index(substring_index(body, ":", -1), "}", 1).cast("double"),
    )
    json_fields = from_json(body, "prediction variant, processing_time_ms variant")
    json_response = _response_struct(
        json_values.opens_object(body),
        json_values.as_integer(json_fields["prediction"]),
        json_values.as_number(json_fields["processing_time_ms"]),
    )
    response = when(body.rlike(_SIMPLE_RESPONSE_PATTERN), fast_path_response).when(
        json_values.is_json(body), json_response
    )
    return when(~http_status.between(400, 599), response)


def derive_outcome(is_object: Column) -> Column:
    """Derive a message's outcome from whether its response is a JSON object; null means no valid response."""
    return (
        when(is_object, labels.OK)
        .when(~is_object, labels.ERROR)
        .otherwise(labels.RETRIES_EXHAUSTED)
    )


def call_end_time(sent_at: Column, duration_us: Column) -> Column:
    return timestamp_micros(unix_micros(sent_at) + duration_us)


def _response_struct(
    is_object: Column, prediction: Column, processing_time_ms: Column
) -> Column:
    return struct(
        is_object.alias("is_object"),
        prediction.alias("prediction"),
        processing_time_ms.alias("processing_time_ms"),
    )
