"""Column expressions for parsing `>` quotations in messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.llm.expressions import let, split_into_runs

_QUOTE_MARKERS = r"^[ \t]*>(?:[ \t>]*>)? ?"
# The attribution line a mail client adds above a quotation, e.g. "On Monday, Ann Lee wrote:". A name
# is one word or a few capitalised words. Any other line is the author's text, however it ends.
_WORD = r"\p{Lu}(?:\.|[\p{L}'-]*+)"
_NAME = rf"(?:\S+|{_WORD}(?: {_WORD}){{1,3}})(?: <[^<>\s]+>)?"
_DATE = r"On (?:[^.!?\n]|\.\d){0,80}(?:\d|day|[AaPp][Mm]),? "
_ATTRIBUTION = rf"[ \t>]*+(?:{_DATE})?{_NAME} wrote:[ \t]*\n(?=\s*+>)"
# A code block ends at a bare fence at least as long as the opening one, or at the end of the text.
_FENCED_CODE = (
    r"(?<fence>`{3,}+(?!.*`)|~{3,}+)(?s:.*?)(?:\n\k<fence>[`~]*[ \t]*(?=\n)|(?=\n\z))"
)
_LINE = rf"(?d)(?:{_ATTRIBUTION})*+({_FENCED_CODE}|.*)\n"
_SENTENCE_BOUNDARY = r"(?<=[.!?]) "


def parse_passages(text: Column) -> Column:
    """Group consecutive lines by quote level into (`level`, `text`) structs, stripping the markers.

    Level 0 is the author's own text. A fenced code block is treated as a single level-0 line, so
    nothing inside it is parsed as a quotation or an attribution.
    """

    def parse_line(line: Column) -> Column:
        return let(
            F.regexp_extract(line, _QUOTE_MARKERS, 0),
            lambda markers: _strip_quote_markers(line, markers),
        )

    def group_lines(lines: Column) -> Column:
        def build_passage(run: Column) -> Column:
            text = F.array_join(run["text"], "\n")
            return F.struct(run[0]["level"].alias("level"), text.alias("text"))

        runs = split_into_runs(
            lines, lambda i: F.get(lines, i)["level"] != F.get(lines, i - 1)["level"]
        )
        return F.transform(runs, build_passage)

    normalised = F.concat(F.regexp_replace(text, r"\r\n?", "\n"), F.lit("\n"))
    return let(
        F.transform(F.regexp_extract_all(normalised, F.lit(_LINE)), parse_line),
        group_lines,
    )


def _strip_quote_markers(line: Column, markers: Column) -> Column:
    level = F.length(F.translate(markers, " \t", ""))
    return F.struct(
        level.alias("level"), F.substr(line, F.length(markers) + 1).alias("text")
    )


def extract_unquoted_text(passages: Column) -> Column:
    """Join the unquoted passages from `parse_passages`, trimming leading and trailing blank lines."""
    unquoted = F.array_join(
        F.filter(passages, lambda passage: passage["level"] == 0)["text"], "\n"
    )
    return F.btrim(unquoted, F.lit("\n"))


def hash_passage_units(passage: Column) -> Column:
    """Return `hash`, `chars` and `share` for the full passage and each line and sentence in it.

    Case and whitespace are normalised, so a quotation still matches when re-wrapped or trimmed to a
    few lines or sentences. A line break may or may not end a sentence, so both splits are hashed.
    The parts overlap, and the full passage's `chars` weight exceeds their sum, so that the original
    message outranks a later one that only repeats the parts.
    """

    def hash_unit(unit: Column, chars: Column, full_text: Column) -> Column:
        share = (F.octet_length(unit) / F.octet_length(full_text)).cast("float")
        return F.struct(
            F.xxhash64(unit).alias("hash"), chars.alias("chars"), share.alias("share")
        )

    def prepend_full_passage(full_text: Column, parts: Column) -> Column:
        min_weight = F.aggregate(
            parts["chars"], F.lit(1), lambda total, chars: total + chars
        )
        return F.array_prepend(
            parts,
            hash_unit(
                full_text, F.greatest(F.length(full_text), min_weight), full_text
            ),
        )

    def build_units(lines: Column) -> Column:
        full_text = F.replace(lines, F.lit("\n"), F.lit(" "))
        sentences = F.concat(
            F.split(full_text, _SENTENCE_BOUNDARY),
            F.split(lines, f"\n|{_SENTENCE_BOUNDARY}"),
        )
        texts = F.array_remove(
            F.array_union(F.split(lines, "\n"), sentences), full_text
        )
        parts = F.transform(texts, lambda text: hash_unit(text, F.length(text), lines))
        units = let(
            parts, lambda bound_parts: prepend_full_passage(full_text, bound_parts)
        )
        return F.when(lines == "", F.array()).when(lines != "", units)

    single_spaced = F.regexp_replace(passage, r"[^\S\n]+", " ")
    return let(
        F.lower(
            F.btrim(F.regexp_replace(single_spaced, r" ?\n\s*", "\n"), F.lit(" \n"))
        ),
        build_units,
    )
