"""Decode raw deliveries into typed messages."""

from collections import defaultdict
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.formats import FORMATS, MESSAGE_TYPES, Field
from tellerline.functions import payloads
from tellerline.functions.columns import any_of, first_match, map_values
from tellerline.operators.sieves import BloomFilter
from tellerline.statuses import Status

_MESSAGE_KEY_COLUMNS = ["message_id", "arrived_at"]


def decode(df: DataFrame, types: tuple[str, ...] = MESSAGE_TYPES) -> DataFrame:
    """Add the columns decoded from each row's ``payload``. ``df`` may be a streaming DataFrame.

    Every row gets ``message_type`` (null unless it is one of the four known types) and ``route`` (the type, or an
    error category). Messages of ``types`` also get ``missing_keys``, ``complete``, ``pending`` and the columns of
    their format; a field that is missing, unparseable or not defined for the type is null. Only the columns used
    downstream are converted.
    """
    for columns in _decoding_steps(types):
        df = df.select("*", *columns)
    return df.drop("parsed", "body")


def decode_by_type(df: DataFrame, *types: str) -> DataFrame:
    """Return decoded rows of ``types``. Filter by ``may_have_message_type`` early to avoid parsing most other rows."""
    return decode(df, types).where(has_message_type(*types))


def decode_all_messages(
    deliveries: DataFrame,
    types: tuple[str, ...] = MESSAGE_TYPES,
    keep_payload: bool = False,
) -> DataFrame:
    """Return one row per message, including malformed ones, with the fields of ``types`` decoded."""
    return _decode_and_deduplicate(
        deliveries, lambda df: decode(df, types), keep_payload
    )


def decode_messages(
    deliveries: DataFrame, *types: str, where: str = "true", keep_payload: bool = False
) -> DataFrame:
    """Return one decoded row per message of ``types`` that matches the ``where`` predicate."""
    candidates = deliveries.where(may_have_message_type(*types))
    return _decode_and_deduplicate(
        candidates, lambda df: decode_by_type(df, *types).where(where), keep_payload
    )


def decode_pending_messages(deliveries: DataFrame, *types: str) -> DataFrame:
    """Return one decoded row per complete, pending message of ``types``."""
    return decode_messages(deliveries, *types, where="pending")


def explode_payload_entries(deliveries: DataFrame) -> DataFrame:
    """Explode each message of a known type into one row per top-level ``key``, with its ``value`` as a variant."""
    entries = payloads.extract_variant(F.col("parsed")).try_cast("map<string, variant>")
    return (
        _decode_and_deduplicate(deliveries, lambda df: df, keep_payload=True)
        .withColumn("parsed", payloads.parse_payload(F.col("payload"), "variant"))
        .withColumn("entries", _with_optimizer_barrier(entries))
        .withColumn("message_type", F.col("entries")["type"].cast("string"))
        .where(has_message_type(*MESSAGE_TYPES))
        .select("message_id", "arrived_at", "message_type", F.explode("entries"))
    )


def has_message_type(*types: str) -> Column:
    return F.col("message_type").isin(*types)


def may_have_message_type(*types: str) -> Column:
    """Build a cheap prefilter with no false negatives: the payload contains a quoted type name or a Unicode escape.

    Uses ``rlike`` because a literal regex search can skip ahead, whereas ``contains`` would stop at every quote.
    """
    patterns = [*(f'"{name}"' for name in types), r"\\u00"]
    return any_of(map(F.col("payload").rlike, patterns))


def _decode_and_deduplicate(
    deliveries: DataFrame, decoder: Callable[[DataFrame], DataFrame], keep_payload: bool
) -> DataFrame:
    """Apply ``decoder`` and drop redeliveries, which are exact duplicates of the original message.

    A large input is parsed before the shuffle, so only the decoded columns in use are shuffled. If the payload is kept,
    only potential duplicates are shuffled. An input with too few partitions to use all cores is repartitioned first.
    """
    df = deliveries.select(*_MESSAGE_KEY_COLUMNS, "payload")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism:
        messages = decoder(
            df.repartition(parallelism, "message_id").dropDuplicates(
                _MESSAGE_KEY_COLUMNS
            )
        )
    elif keep_payload:
        duplicates = BloomFilter(
            df.groupBy("message_id").count().where("count > 1"), "message_id"
        )
        messages = decoder(
            duplicates.passed(df).unionByName(
                duplicates.caught(df).dropDuplicates(_MESSAGE_KEY_COLUMNS)
            )
        )
    else:
        messages = decoder(df).dropDuplicates(_MESSAGE_KEY_COLUMNS)
    return messages if keep_payload else messages.drop("payload")


def _with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer cannot inline it into every downstream filter."""
    return F.explode_outer(F.array(value))


@cache
def _decoding_steps(types: tuple[str, ...]) -> list[list[Column]]:
    keys = dict.fromkeys(key for name in types for key in FORMATS[name])
    body_schema = f"struct<type: string, {payloads.SENTINEL_KEY}: string{''.join(f', {key}: variant' for key in keys)}>"
    declared_type = F.col("body.type")
    envelope_steps = [
        [payloads.parse_payload(F.col("payload"), body_schema).alias("parsed")],
        [
            _with_optimizer_barrier(payloads.extract_struct(F.col("parsed"))).alias(
                "body"
            )
        ],
        [
            F.when(declared_type.isin(*MESSAGE_TYPES), declared_type).alias(
                "message_type"
            )
        ],
        [_route_column().alias("route")],
    ]
    if not types:
        return envelope_steps
    is_complete = F.col("missing_keys").eqNullSafe("")
    is_pending = is_complete & F.col("message_status").eqNullSafe(int(Status.PENDING))
    return [
        *envelope_steps,
        [_missing_keys_column(types).alias("missing_keys"), *_decode_fields(types)],
        [is_complete.alias("complete"), is_pending.alias("pending")],
    ]


def _route_column() -> Column:
    """Return the message type or an error category. Only payloads without a known type are parsed again."""

    def classify_error(parsed: Column) -> Column:
        value = payloads.extract_variant(parsed)
        return (
            F.when(value.isNull(), "bad_json")
            .when(F.isnull("body"), "not_object")
            .when(F.try_variant_get(value, "$.type", "variant").isNull(), "no_type")
            .otherwise("unknown_type")
        )

    return F.coalesce(
        "message_type",
        F.transform(
            F.array(payloads.parse_payload(F.col("payload"), "variant")), classify_error
        )[0],
    )


def _missing_keys_column(types: tuple[str, ...]) -> Column:
    missing = {
        name: [F.when(F.isnull(f"body.{key}"), key) for key in sorted(FORMATS[name])]
        for name in types
    }
    return map_values(
        "message_type",
        {name: F.concat_ws(",", *keys) for name, keys in missing.items()},
    )


def _decode_fields(types: tuple[str, ...]) -> list[Column]:
    sources_by_field = defaultdict(lambda: defaultdict(list))
    for name in types:
        for key, field in FORMATS[name].items():
            sources_by_field[field][key].append(name)
    return [
        _decode_field(field, types_by_key)
        for field, types_by_key in sources_by_field.items()
    ]


def _decode_field(field: Field, types_by_key: dict[str, list[str]]) -> Column:
    def read_value(key: str) -> Column:
        extra_args = (
            [payloads.extract_number_literal(F.col("payload"), key)]
            if field.read is payloads.money
            else []
        )
        return field.read(F.col(f"body.{key}"), *extra_args)

    return first_match(
        (has_message_type(*types), read_value(key))
        for key, types in types_by_key.items()
    ).alias(field.column)
