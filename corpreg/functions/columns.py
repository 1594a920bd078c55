"""Column expressions for registry fields: ids, flags, codes, decimals and nulls.

Each function returns a native Spark ``Column``; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpreg.specs import DEFAULT_NULL_TOKENS


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_id(root="cnpj_basico", branch="cnpj_ordem", dv="cnpj_dv") -> Column:
    """The 14-character establishment id: root, branch and check digits as stored.

    ``concat`` is null when any part is null; nothing is padded or trimmed.
    """
    return F.concat(_c(root), _c(branch), _c(dv))


def format_id(cnpj) -> Column:
    """Apply the display mask ``NN.NNN.NNN/NNNN-NN``; null unless exactly 14 characters."""
    c = _c(cnpj)
    masked = F.concat(F.substring(c, 1, 2), F.lit("."), F.substring(c, 3, 3), F.lit("."),
                      F.substring(c, 6, 3), F.lit("/"), F.substring(c, 9, 4), F.lit("-"),
                      F.substring(c, 13, 2))
    return F.when(F.char_length(c) == 14, masked)


def decode_flag(column, true_value: str = "1") -> Column:
    """One-character code → boolean: exact match is true, other values false, null stays null."""
    return _c(column) == F.lit(true_value)


def decode_enum(column, mapping: Mapping[str, str]) -> Column:
    """Code → ``struct<codigo, descricao>`` through a small in-plan map.

    An unknown code keeps the code with a null label; a null code gives a
    null struct.
    """
    c = _c(column)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    label = F.try_element_at(F.create_map(*pairs), c) if pairs else F.lit(None).cast("string")
    return F.when(c.isNotNull(), F.struct(c.alias("codigo"), label.alias("descricao")))


def coded(code, label) -> Column:
    """``struct<codigo, descricao>`` from a code and a label column; null when the code is."""
    c = _c(code)
    return F.when(c.isNotNull(), F.struct(c.alias("codigo"), _c(label).alias("descricao")))


# ``\z`` is the very end: ``$`` would also match before a final line break.
_DECIMAL_COMMA = r"^[0-9]+(,[0-9]{1,2})?\z"


def parse_decimal_comma(column, precision: int = 19, scale: int = 2, mark: str = ",") -> Column:
    """Decimal-comma text → ``decimal(precision, scale)``.

    Only digits, optionally followed by the mark and one or two digits, are
    read (leading zeros allowed); anything else, or a value too large for the
    type, gives null.
    """
    c = _c(column)
    pattern = _DECIMAL_COMMA if mark == "," else r"^[0-9]+(" + "\\" + mark + r"[0-9]{1,2})?\z"
    text = F.replace(c, F.lit(mark), F.lit("."))
    return F.when(c.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))


def null_if_token(column, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly; otherwise unchanged."""
    c = _c(column)
    return F.when(~c.isin(list(tokens)), c)
