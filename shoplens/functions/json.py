"""JSON expressions: typed parsing with rejects, and editing open objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

OPEN_OBJECT = T.MapType(T.StringType(), T.VariantType())


def parse_record(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` with a declared schema; null if it is not one JSON object."""
    return _only_object(text, schema)


def _only_object(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind`` if it is a JSON object and nothing else.

    Spark's reader stops after the first value and ignores what follows.  As
    the first of two array elements, the text must end where its value ends.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(kind), _STRICT)
    # named twice, as in when(size(both) == 2, both[0]), the text would be parsed twice
    alone = F.filter(F.array(both), lambda found: F.size(found) == 2)
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` (a parse expression) as column ``name``, evaluated once.

    The value comes out of a one-row generator.  Catalyst does not rewrite
    filters through a generator, so a later filter on a field derived from
    the parse (such as "no reject reason") stays above it instead of being
    turned into extra copies of the whole parse.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def not_an_object(parsed: Column) -> Column:
    """True when the parsed text was not a JSON object (bad JSON, array,
    scalar, 'null', empty or null text)."""
    return parsed.isNull()


def json_integer(value: Column) -> Column:
    """The value as bigint when it is a JSON integer, else null.

    A quoted number, a fraction or an integer too large for bigint is null.
    """
    return F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def parse_open_object(text: Column) -> Column:
    """Parse a JSON object keeping every key and value as written
    (numbers stay numbers, nested objects stay objects); null if ``text`` is
    not a JSON object."""
    return _only_object(text, OPEN_OBJECT)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Accept objects that name a key twice, as JSON allows; the last value
    counts.  Left alone where the session sets the option itself."""
    if not spark.conf.get(REPEATED_KEYS, None):
        spark.conf.set(REPEATED_KEYS, "true")


def string_member(obj: Column, key: str) -> Column:
    """Member ``key`` of an open object when it is a JSON string, else null."""
    v = F.element_at(obj, F.lit(key))
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def with_member_first(obj: Column, key: str, json_value: Column) -> Column:
    """JSON text of ``obj`` with ``key`` set to ``json_value`` (JSON text).

    Every other member is kept; any earlier ``key`` is replaced.  Built by
    splicing text so that repeated keys elsewhere in the object never fail
    the row.
    """
    rest = F.to_json(F.map_filter(obj, lambda k, _: k != F.lit(key)))
    head = F.concat(F.lit('{"' + key + '":'), json_value)
    return F.when(obj.isNotNull(),
                  F.when(rest == "{}", F.concat(head, F.lit("}")))
                  .otherwise(F.concat(head, F.lit(","), F.substr(rest, F.lit(2), F.length(rest) - 1))))
