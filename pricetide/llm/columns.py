"""Column expressions for texts, words and word spans."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_char_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for a regex character class. Java looks up listed ones, but tests ranges one by one."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


WHITE_SPACE = to_char_class(string.whitespace)

# Join key for attaching results to their source rows. Using both columns handles null and duplicate ids safely.
ROW_KEY = ["doc_key", "text_key"]

SPANS = "array<struct<start:int,stop:int>>"


def row_key(docs: DataFrame) -> list[Column]:
    """Return the `ROW_KEY` expressions. Rows with the same `doc_id` and `text` have the same key."""
    doc_key = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    return [doc_key.alias("doc_key"), F.hash(docs["text"]).alias("text_key")]


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a table with one row per `ROW_KEY` to the documents. Select columns as `docs[name]` or `results[name]`."""
    return docs.join(
        results,
        [
            key == results[name]
            for key, name in zip(row_key(docs), ROW_KEY, strict=True)
        ],
        how,
    )


def columns_with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Return the document columns with `text` replaced. If present, `n_chars` is recomputed where the text changes."""
    overrides = {"text": text}
    if "n_chars" in docs.columns:
        length = let(
            text,
            lambda new: F.when(new != docs["text"], F.length(new)).otherwise(
                docs["n_chars"]
            ),
        )
        overrides["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return [
        overrides[name].alias(name) if name in overrides else docs[quoted(name)]
        for name in docs.columns
    ]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text into non-empty words on the separators. Null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(f"[^{WHITE_SPACE}]"), F.lit(False))


def index_sequence(count: Column) -> Column:
    """Return the indices from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def span(start: Column, stop: Column) -> Column:
    """Build the half-open span `[start, stop)` of zero-based word indices."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge a non-empty array of spans into sorted, disjoint spans that cover the same words."""

    def merge_sorted(starts: Column, stops: Column) -> Column:
        # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops,
            lambda stop, i: (i == F.size(stops) - 1) | (F.get(starts, i + 1) > stop),
        )
        return F.zip_with(merged_starts, merged_stops, span)

    sorted_starts = F.sort_array(spans["start"])
    sorted_stops = F.sort_array(spans["stop"])
    return let(
        sorted_starts,
        lambda starts: let(sorted_stops, lambda stops: merge_sorted(starts, stops)),
    )


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS))


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def remove_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words covered by sorted, disjoint spans, along with their trailing separators.

    All other characters are preserved. The text is unchanged if `spans` is null or empty.
    """

    def extract_uncovered_segments(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.size(words)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.concat_ws(
                "", F.slice(words, start + 1, stop - start)
            ),
        )

    leading = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(spans) > 0,
        F.concat_ws("", leading, let(words, extract_uncovered_segments)),
    ).otherwise(text)
