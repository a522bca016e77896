"""Text helpers: form fields, numerals and key-name conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional point and digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"

# Money is summed exactly as decimals of this type, then rounded to cents.
AMOUNT_DECIMAL = "decimal(30,8)"


def form_field_present(body: Column, name: str) -> Column:
    """True when the form-encoded ``body`` has a field named exactly ``name``."""
    return F.coalesce(body.rlike(f"(^|&){name}(=|&|$)"), F.lit(False))


def form_field_raw(body: Column, name: str) -> Column:
    """Raw (still encoded) value of the first field named ``name``.

    Fields are separated by '&' and the name ends at the first '='; a field
    with no '=' has the empty value.  Null when the field is absent.
    """
    value = F.regexp_extract(body, f"(?:^|&){name}(?:=([^&]*))?(?=&|$)", 1)
    return F.when(form_field_present(body, name), value)


def percent_decode(raw: Column) -> Column:
    """Decode %XX escapes as UTF-8 and '+' as space; a '%' that starts no
    escape stands for itself."""
    return F.try_url_decode(F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25"))


def numeral_value(text: Column, pattern: str, target: str, trim: bool = False) -> Column:
    """Cast ``text`` to ``target`` when it is a numeral matching ``pattern``.

    Anything else gives null: 'n/a', '', '-', 'x', 'NaN', '1,204.50'.
    With ``trim``, surrounding white space is ignored.
    """
    if trim:
        text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(pattern), text.try_cast(target))


def snake_to_camel(name: Column) -> Column:
    """delivery_address -> deliveryAddress: split on '_', capitalise the
    first letter of every part after the first, join."""
    parts = F.split(name, "_")
    capped = F.transform(
        parts,
        lambda p, i: F.when(i == 0, p).otherwise(
            F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ),
    )
    return F.array_join(capped, "")


def json_string_literal(text: Column) -> Column:
    """``text`` as a JSON string literal with quotes and escapes; 'null' for null."""
    wrapped = F.to_json(F.array(text))
    # '["..."]' or '[null]' -> strip the brackets
    return F.substr(wrapped, F.lit(2), F.length(wrapped) - 2)


def json_object_text(pairs: Column, key=lambda name: name) -> Column:
    """Text of a JSON object built from an array of ``struct(name, value)``.

    Each value becomes a JSON string (or null); ``key`` maps a name to its
    JSON key.  Members keep their order, and a repeated key is written twice
    instead of failing the row.
    """
    members = F.transform(
        pairs,
        lambda p: F.concat(
            json_string_literal(key(p["name"])), F.lit(":"), json_string_literal(p["value"])
        ),
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
