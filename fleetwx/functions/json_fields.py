"""Reading fields out of JSON text with Spark's variant type.

Variant keeps what plain JSON-path functions lose: a key holding JSON null is
present, a missing key is absent.  Bodies that do not parse give a null variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text to a variant; null when the text is not exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as the first of two array elements: any text after its value
    moves, hides or breaks the second one.  The second is a hash of the text, which
    the text itself can't hold.
    """
    end = F.hex(F.xxhash64(text))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))

    def first(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "string") == end) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(both), first), 1)  # the lambda keeps the parse to one


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, numbers as digits; JSON null and absence give null."""
    return F.try_variant_get(v, path, "string")


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    return F.variant_get(v, path, "variant").isNotNull()


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (false for null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_false(v: Column, path: str) -> Column:
    """True only when ``path`` holds the JSON boolean false (not "false", 0 or null)."""
    node = F.variant_get(v, path, "variant")
    return F.coalesce(
        (F.schema_of_variant(node) == "BOOLEAN") & (F.try_variant_get(node, "$", "boolean") == F.lit(False)),
        F.lit(False),
    )


def integer_at(v: Column, path: str) -> Column:
    """The JSON integer at ``path`` as a long; null for any other type."""
    node = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "BIGINT", F.try_variant_get(node, "$", "bigint"))


def checked(text: Column, value: Column, what: str) -> Column:
    """``value`` read from ``text``; fails the job when ``text`` is present but unreadable.

    Both arguments should be columns computed in an earlier projection, so the
    expensive extraction behind them is evaluated once per row.
    """
    return F.when(
        text.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not readable: "), text))
    ).otherwise(value)


def with_checked_values(df, specs: dict[str, tuple[Column, str, str]]):
    """Add typed columns read from text in three projections: text, cast, check.

    ``specs`` maps an output column to (text expression, Spark type, label).
    '' and null text give null; other text that does not convert fails the job.
    Each stage's columns are referenced more than once by the next, so Spark
    keeps the stages apart and extracts every value exactly once.
    """
    df = df.withColumns({f"_text_{name}": F.nullif(text, F.lit("")) for name, (text, _, _) in specs.items()})
    df = df.withColumns({f"_try_{name}": F.col(f"_text_{name}").try_cast(t) for name, (_, t, _) in specs.items()})
    df = df.withColumns(
        {name: checked(F.col(f"_text_{name}"), F.col(f"_try_{name}"), what) for name, (_, _, what) in specs.items()}
    )
    return df.drop(*[f"_text_{n}" for n in specs], *[f"_try_{n}" for n in specs])
