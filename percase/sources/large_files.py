"""Parallel reading of a text file whose records may contain the record separator.

Spark divides a file into byte ranges (*splits*) and breaks those into *fragments* at a separator,
without knowing whether the separator is inside quotes or brackets. That parser state depends on
all preceding input, so each fragment gets a state *transition* (the ``effect`` column) for both
possible start states: outside and inside quotes. Composing the transitions within each split and
then across splits determines whether a record ends after each fragment. The resulting records do
not depend on the split boundaries.

Short fragments, such as lines, are grouped into *bundles* of consecutive fragments, each processed
as one long fragment. Once a bundle's start state is known, it is split into records within its row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from percase.functions import csv_text, json_text
from percase.functions.arrays import bind, record
from percase.operators.scans import SegmentedScan, preceding_rows_frame
from percase.operators.sizing import broadcast_if_small, get_shuffle_partitions
from percase.storage.folders import Location, stored

# Sorting by these columns orders rows by file path, then by position within the file.
POSITION_COLUMNS = ["file", "split", "place"]
IN_FILE_ORDER = SegmentedScan(*POSITION_COLUMNS)

# An unclosed quote or bracket makes the rest of a file one record. Oversized records fail the job.
MAX_RECORD_BYTES = 64 * 2**20
PIECES_PER_BUNDLE = 256


@dataclass(frozen=True)
class RecordSyntax:
    """Rules for finding record boundaries in a file format.

    Attributes:
        separator: The string that terminates every record.
        effect: The transition function. Takes a fragment's text and whether it starts inside
            quotes, and returns the :func:`state` after the fragment and its separator, with the
            depth counted from 0.
        depth: The bracket nesting depth between records.
        cut: Takes a bundle's text and whether it starts inside a record, and splits it at the
            separators that end a record. If None, fragments are not bundled.
    """

    separator: str
    effect: Callable[[Column, bool], Column]
    depth: int = 0
    cut: Callable[[Column, Column], Column] | None = None


def state(quoted: Column, depth: Column) -> Column:
    """Build a parser state struct: an in-quotes flag (0 or 1) and the bracket nesting depth."""
    return record(quoted=quoted.cast("int"), depth=depth.cast("long"))


def delimited_syntax(delimiter: str) -> RecordSyntax:
    """Return the syntax for delimited text, where quoted cells may contain line breaks."""

    def compute_transition(line: Column, quoted: bool) -> Column:
        prefixed = F.concat(F.lit('"' * quoted), line)
        ends_quoted = F.when(
            line.contains('"'), csv_text.has_unclosed_quote(prefixed, delimiter)
        )
        return state(ends_quoted.otherwise(quoted), F.lit(0))

    def split_bundle(lines: Column, quoted: Column) -> Column:
        def strip_added_quote(part: Column, index: Column) -> Column:
            return F.when(quoted & (index == 0), F.substr(part, F.lit(2))).otherwise(
                part
            )

        prefixed = F.concat_ws("", F.when(quoted, '"'), lines)
        return F.transform(
            csv_text.split_at_line_feeds(prefixed, delimiter), strip_added_quote
        )

    return RecordSyntax("\n", compute_transition, cut=split_bundle)


def json_array_syntax() -> RecordSyntax:
    """Return the syntax for a JSON array of objects, which may be nested and span lines."""

    def compute_transition(fragment: Column, quoted: bool) -> Column:
        def compute_end_state(text: Column) -> Column:
            unquoted = F.substring_index(text, '"', 1)
            return state(
                text.contains('"'), json_text.count_unclosed_brackets(unquoted)
            )

        enclosed = F.concat(F.lit('"' * quoted), fragment, F.lit("}"))
        return bind(json_text.strip_string_literals(enclosed), compute_end_state)

    return RecordSyntax("}", compute_transition, depth=1)


def read_fragments(
    source: Location, separator: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the ``text`` between separators, with positions, from a file or a folder tree.

    The encoding must be ASCII-compatible for the separator. Invalid UTF-8 becomes U+FFFD.
    """
    fragments = source.spark.read.text(
        source.path, lineSep=separator, recursiveFileLookup=True
    )
    decoded = F.decode(F.col("value").cast("binary"), encoding)
    return fragments.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.make_valid_utf8("value") if encoding.upper() == "UTF-8" else decoded).alias(
            "text"
        ),
    )


def read_records(
    source: Location, syntax: RecordSyntax, encoding: str = "UTF-8"
) -> DataFrame:
    """Read each record's ``text``, without its terminator, and a position in its first split.

    ``is_first`` and ``is_last`` flag a file's first and last records. Only records that span
    multiple fragments or bundles are reassembled with a shuffle.
    """
    fragments = read_fragments(source, syntax.separator, encoding)
    fragments = _with_record_boundaries(
        _bundle_fragments(fragments, syntax) if syntax.cut else fragments, syntax
    )
    text = F.col("text")
    too_long = (F.octet_length(text) >= MAX_RECORD_BYTES) & text.contains(
        syntax.separator
    )
    is_complete = F.col("starts_record") & F.col("ends_record") & ~too_long
    parts = fragments.filter(~is_complete)
    if syntax.cut:
        fragments = _split_bundles(fragments, syntax)
        parts = _split_bundles(parts, syntax).filter(~is_complete)
    start = F.when(F.col("starts_record"), F.struct("split", "place"))
    parts = IN_FILE_ORDER.forward_fill(parts.withColumn("start", start), "start")

    record_size = F.sum(F.octet_length("text") + 1).over(
        Window.partitionBy("file", "start")
    )
    error_message = F.format_string(
        "a quote or bracket is not closed in %s, after byte %d", "file", "start.split"
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "place", "text")))[
        "text"
    ]
    reassembled = (
        parts.withColumn("size", record_size)
        .filter(
            F.assert_true(F.col("size") <= MAX_RECORD_BYTES, error_message).isNull()
        )
        .groupBy("file", "start")
        .agg(
            F.array_join(sorted_texts, syntax.separator).alias("text"),
            *[F.max(name).alias(name) for name in ("is_first", "is_last")],
        )
        .select("file", "start.*", "text", "is_first", "is_last")
    )
    return fragments.filter(is_complete).select(reassembled.columns).union(reassembled)


def _bundle_fragments(fragments: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Concatenate a split's consecutive fragments into bundles, keeping the first position."""
    bundle = (F.col("place") - F.col("place") % PIECES_PER_BUNDLE).alias("bundle")
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return (
        fragments.groupBy(bundle, *IN_FILE_ORDER.split_key)
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_texts, syntax.separator).alias("text"),
        )
        .drop("bundle")
    )


def _split_bundles(bundles: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Split bundles with boundary flags into parts. Only the first and last can be partial records.

    Repartitioning by bundle keeps all cores busy during parsing, even with few input splits.
    """
    with_parts = bundles.repartition(
        get_shuffle_partitions(bundles), *POSITION_COLUMNS
    ).withColumn("parts", syntax.cut(F.col("text"), ~F.col("starts_record")))
    # With a non-outer explode, Spark would split each bundle again to check that it is non-empty.
    parts = with_parts.withColumn("count", F.size("parts")).select(
        "*", F.posexplode_outer("parts")
    )
    is_first_part = F.col("pos") == 0
    is_last_part = F.col("pos") == F.col("count") - 1
    return parts.select(
        *IN_FILE_ORDER.split_key,
        (F.col("place") + F.col("pos")).alias("place"),
        F.col("col").alias("text"),
        (F.col("is_first") & is_first_part).alias("is_first"),
        (F.col("is_last") & is_last_part).alias("is_last"),
        (F.col("starts_record") | ~is_first_part).alias("starts_record"),
        (F.col("ends_record") | ~is_last_part).alias("ends_record"),
    )


def _with_record_boundaries(fragments: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Flag whether each fragment starts or ends a record, and is first or last in its file."""
    scan, transition = IN_FILE_ORDER, F.col("effect")
    end_states = F.array(
        *[syntax.effect(F.col("text"), quoted) for quoted in (False, True)]
    )
    fragments = scan.by_split(fragments).withColumn("effect", end_states)
    # Materialize for reuse, and because rereading the file might produce different splits.
    fragments = stored(_with_prefix_transition(fragments, scan.within_split))

    cumulative = F.transform(
        "earlier_effect", lambda start_state: _apply_transition(start_state, transition)
    )
    splits = fragments.groupBy(scan.split_key).agg(
        F.max_by(cumulative, "place").alias("effect"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    adjacent_splits = F.lag("split").over(scan.across_splits), F.lead("split").over(
        scan.across_splits
    )
    splits = _with_prefix_transition(splits, scan.across_splits).select(
        *scan.split_key,
        F.col("earlier_effect")[0].alias("entered"),
        F.when(adjacent_splits[0].isNull(), F.col("first_place")).alias("first_place"),
        F.when(adjacent_splits[1].isNull(), F.col("last_place")).alias("last_place"),
    )

    def is_boundary(parser_state: Column) -> Column:
        return (parser_state["quoted"] == 0) & (parser_state["depth"] <= syntax.depth)

    entry_state = _apply_transition(F.col("entered"), F.col("earlier_effect"))
    is_last = F.col("place").eqNullSafe(F.col("last_place"))
    return fragments.join(broadcast_if_small(stored(splits)), scan.split_key).select(
        *POSITION_COLUMNS,
        "text",
        F.col("place").eqNullSafe(F.col("first_place")).alias("is_first"),
        is_last.alias("is_last"),
        is_boundary(entry_state).alias("starts_record"),
        (is_boundary(_apply_transition(entry_state, transition)) | is_last).alias(
            "ends_record"
        ),
    )


def _apply_transition(start_state: Column, transition: Column) -> Column:
    step = transition[start_state["quoted"]]
    return state(step["quoted"], start_state["depth"] + step["depth"])


def _with_prefix_transition(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``earlier_effect``, the composed transition of all preceding rows in the window.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The current
    state is therefore the last reset value, adjusted by the parity of the toggles since then.
    """
    preceding = preceding_rows_frame(window)
    transition = F.col("effect")
    toggles = F.col("_flips")
    from_unquoted = transition[0]["quoted"]
    from_quoted = transition[1]["quoted"]
    last_reset = F.last(
        F.when(from_unquoted == from_quoted, from_unquoted + toggles), ignorenulls=True
    )

    def compute_prefix_state(quoted: int) -> Column:
        quote_state = ((F.coalesce("_settled", F.lit(quoted)) + toggles) % 2).cast(
            "int"
        )
        return state(
            quote_state,
            F.zeroifnull(F.sum(transition[quote_state]["depth"]).over(preceding)),
        )

    return (
        df.withColumn("_flips", F.count_if(from_unquoted > from_quoted).over(preceding))
        .withColumn("_settled", last_reset.over(preceding))
        .withColumn(
            "earlier_effect", F.array(compute_prefix_state(0), compute_prefix_state(1))
        )
        .drop("_flips", "_settled")
    )
