"""Line dedup: repeated passages found by content-defined chunks of lines.

Long lines are wrapped at places that depend on the nearby words alone, so a
passage has the same lines wherever it stands, also inside a paragraph.  A
rolling hash over the hashes of successive lines chooses where chunks begin: at
the least value of each neighbourhood, which no text further away can shift.
Chunks that begin like an earlier one are candidates.  Their text is then
compared with the earlier text, line by line in both directions and word by word
at the ends, and long stretches of equal text are removed, except for the first
occurrence.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.tables import persisted, read_table

# Passages of more words than this are removed.
MOST_WORDS = 50
# So many characters of a script without spaces count as a passage too.
MOST_CHARS = 250

# The rolling hash spans so many lines, and a chunk begins at the least hash of so many places.
ROLL, NEAR = 3, 4
# Lines to compare on both sides of a chunk's begin; beyond them the next chunk begins.
REACH = NEAR + ROLL
# The low bits of a hash are replaced by the line's number, so that ties go to the first.
_NUMBER = (1 << 24) - 1

# Lines end with a clause.  Those that are long even so are wrapped between two words, by the
# letters that meet there; and if need be, at marks and letters of other scripts.  A text that
# ends with a clause has an empty last line.
_CLAUSE = r"[^\n,.;:!?]*+[\n,.;:!?]++|[^\n,.;:!?]++|(?<=[\n,.;:!?])\z|^\z"
_WRAPS = [
    (80, r"(?<=[adegjmpstvyADEGJMPSTVY] )(?=[adegjmpstvyADEGJMPSTVY])"),
    (200, r"(?<=[،؛؟।、。，！？；])|(?<=[а-иА-Иα-ιא-טا-سक-ड] )(?=[а-иА-Иα-ιא-טا-سक-ड])"
          r"|(?<=[一-俿぀-た])(?=[开-濿チ-ヿ])"),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    A plain reference inside a lambda may be inlined by the optimizer and then
    computed again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lines_of(text: Column) -> Column:
    """The text as an array of short lines, which give it back when joined."""
    def wrapped(lines: Column, wraps: list[tuple[int, str]]) -> Column:
        """Only what one pattern has wrapped can be long enough for the next."""
        (most, wrap), *further = wraps

        def parts(line: Column) -> Column:
            split = F.split(line, wrap, -1)
            return wrapped(split, further) if further else split

        return F.flatten(F.transform(lines, lambda line: F.when(
            F.length(line) > most, parts(line)).otherwise(F.array(line))))

    return wrapped(F.regexp_extract_all(text, F.lit(_CLAUSE), F.lit(0)), _WRAPS)


def chunk_starts(lines: Column) -> Column:
    """Where chunks begin: structs of ``line`` (from 0), ``hash`` (of the first lines) and ``span``.

    ``span`` is the number of lines to the next chunk.  Where the same lines recur in a
    row, all belong to one chunk.
    """
    def rolled(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (ROLL - 1), F.lit(1))),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, ROLL)]))

    def least(rolling: Column) -> Column:
        numbered = F.transform(rolling, lambda h, i: h.bitwiseAND(F.lit(~_NUMBER)).bitwiseOR(i.cast("long")))
        return let(numbered, lambda all_: F.array_distinct(F.transform(
            F.slice(all_, 1, F.greatest(F.size(all_) - (NEAR - 1), F.lit(1))),
            lambda h, i: F.least(h, *[F.get(all_, i + k) for k in range(1, NEAR)]))))

    def starts(rolling: Column) -> Column:
        all_ = F.transform(least(rolling), lambda h: let(
            h.bitwiseAND(F.lit(_NUMBER)).cast("int"),
            lambda line: F.struct(line.alias("line"), F.get(rolling, line).alias("hash"))))
        return let(all_, lambda all_: F.filter(
            all_, lambda s, i: F.coalesce(s["hash"] != F.get(all_, i - 1)["hash"], F.lit(True))))

    def spanned(starts: Column) -> Column:
        return F.transform(starts, lambda s, i: s.withField(
            "span", F.coalesce(F.get(starts, i + 1)["line"], F.size(lines)) - s["line"]))

    return let(let(let(F.transform(lines, lambda line: F.xxhash64(line)), rolled), starts), spanned)


def _size_of(words: Column, n: Column) -> Column:
    return F.length(F.array_join(F.slice(words, 1, n), " "))


def shared_start(a: Column, b: Column) -> Column:
    """How many characters two lines have in common at the start, in whole words."""
    def count(own: Column) -> Column:
        same = F.zip_with(own, F.split(b, " ", -1), lambda x, y: F.coalesce(x == y, F.lit(False)))
        return let(F.array_position(same, False).cast("int") - 1, lambda n: F.when(n > 0, _size_of(own, n)))

    return F.coalesce(let(F.split(a, " ", -1), count), F.lit(0))


def shared_end(a: Column, b: Column) -> Column:
    """How many characters two lines have in common at the end, in whole words."""
    def count(own: Column) -> Column:
        same = F.zip_with(own, F.reverse(F.split(b, " ", -1)), lambda x, y: F.coalesce(x == y, F.lit(False)))
        return let(F.array_position(same, False).cast("int") - 1, lambda n: F.when(n > 0, _size_of(own, n)))

    return F.coalesce(let(F.reverse(F.split(a, " ", -1)), count), F.lit(0))


def equal_stretches(lines: Column, at: Column, other: Column) -> Column:
    """Where ``lines`` from line ``at`` on have the text of ``other``.

    Returns structs of the first line, the line after the last, and how many
    characters more are equal ``before`` and ``after`` them.  These belong to lines
    that are wrapped in another way; text that begins or ends a line of its own in
    the document is compared as a whole.
    """
    def own(i: Column) -> Column:
        return F.get(lines, at + i)

    def before(a: Column) -> Column:
        return F.when(~own(a - 1).endswith("\n"), shared_end(own(a - 1), F.get(other, a - 1)))

    def after(b: Column) -> Column:
        return F.when(~own(b).endswith("\n"), shared_start(own(b + 1), F.get(other, b + 1)))

    def stretches(equal: Column) -> Column:
        firsts = F.filter(equal, lambda p, i: F.coalesce(F.get(equal, i - 1) < p - 1, F.lit(True)))
        lasts = F.filter(equal, lambda p, i: F.coalesce(F.get(equal, i + 1) > p + 1, F.lit(True)))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(
            (at + a).alias("first"), (at + b + 1).alias("next"),
            F.coalesce(before(a), F.lit(0)).alias("before"), F.coalesce(after(b), F.lit(0)).alias("after")))

    places = F.filter(F.sequence(F.lit(0), F.size(other) - 1), lambda i: own(i) == F.get(other, i))
    return let(places, stretches)


def merged(stretches: Column) -> Column:
    """Stretches in order, with those joined that overlap or touch."""
    def join(last: Column, one: Column) -> Column:
        return F.struct(
            last["first"].alias("first"), F.greatest(last["next"], one["next"]).alias("next"),
            F.when(one["first"] == last["first"], F.greatest(last["before"], one["before"]))
            .otherwise(last["before"]).alias("before"),
            F.when(one["next"] == last["next"], F.greatest(last["after"], one["after"]))
            .when(one["next"] > last["next"], one["after"]).otherwise(last["after"]).alias("after"))

    def add(state: Column, one: Column) -> Column:
        last = state["last"]
        return F.when(one["first"] <= last["next"], F.struct(state["done"].alias("done"), join(last, one).alias("last"))
                      ).otherwise(F.struct(F.concat(state["done"], F.array(last)).alias("done"), one.alias("last")))

    kind = "struct<first:int,next:int,before:int,after:int>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("last"))
    return F.filter(F.aggregate(F.array_sort(stretches), start, add,
                                lambda state: F.concat(state["done"], F.array(state["last"]))), lambda s: s.isNotNull())


def in_characters(lines: Column, stretches: Column) -> Column:
    """The stretches as structs of ``start`` and ``end`` (exclusive) in the joined text."""
    def up_to(line: Column) -> Column:
        return F.length(F.array_join(F.slice(lines, 1, line), ""))

    return F.transform(stretches, lambda s: F.struct(
        (up_to(s["first"]) - s["before"]).alias("start"), (up_to(s["next"]) + s["after"]).alias("end")))


def cut(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)


def is_passage(part: Column) -> Column:
    """Over 50 words, or over 250 characters where words are not parted by spaces."""
    return let(F.size(F.split(F.trim(part), r"\s+")), lambda words: (words > MOST_WORDS) | (
        (F.length(part) > MOST_CHARS) & (F.length(part) > 20 * words)))


def without(text: Column, passages: Column) -> Column:
    """The text without ``passages``; a line that loses its end still ends there."""
    def before(one: Column, i: Column) -> Column:
        start = F.coalesce(F.get(passages, i - 1)["end"], F.lit(0))
        return let(cut(text, start, one["start"]), lambda kept: F.when(
            (kept != "") & ~kept.endswith("\n") & cut(text, one["start"], one["end"]).contains("\n"),
            F.concat(F.rtrim(kept), F.lit("\n"))).otherwise(kept))

    last = F.element_at(passages, -1)["end"]
    kept = F.array_join(F.transform(passages, before), "")
    return F.when(last >= F.length(text), F.rtrim(kept, F.lit(" \n"))).otherwise(
        F.concat(kept, cut(text, last, F.length(text))))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage of over 50 words cut out but its first occurrence.

    The first occurrence is the one in the smallest id (NULL counts as 0), then the
    foremost.  Text is removed only where it equals earlier text.  A passage is
    found if it holds some six whole clauses or wrapped lines, which 50 words do.
    Rows that repeat both id and text count as one document and stay alike.
    NULL and empty texts stay as they are.

    Returns ``row`` (the original row with all its columns, as a struct), ``text``
    (what remains of it) and ``removed_chunks``, the number of passages cut out.
    """
    # The row is held in an array, so that both joins below read the same columns
    # and share one shuffle of the texts.
    # A document is known by id and text; its keys are never NULL, so that grouping and
    # joining by them take one shuffle.
    own_id = F.col(f"`{id_col}`")
    rows = docs.select(F.array(F.struct("*")).alias("held"),
                       F.coalesce(own_id, F.lit(0).cast(docs.select(own_id).schema[0].dataType)).alias("id"),
                       F.hash(own_id.isNull(), F.col(f"`{text_col}`")).alias("same"))
    text = F.get(F.transform("held", lambda row: row[text_col]), F.lit(0))

    # Chunks are dealt out by hash once, both for finding the repeated ones and for joining them.
    begun = (
        rows.where(F.length(text) > 2 * MOST_WORDS)
        .select("id", "same", F.explode(let(lines_of(text), chunk_starts)).alias("at"))
        .select("id", "same", "at.*").repartition("hash")
    )
    place = F.struct("id", "same", "line", "span")
    repeated = (
        begun.groupBy("hash").agg(F.count("*").alias("times"), F.min(place).alias("first"))
        .where("times > 1").drop("times")
    )
    # Chunks of a document that stand equally far from their first occurrences in
    # another one are compared with it together.
    shift = F.col("line") - F.col("first.line")
    pairs = persisted(
        begun.join(repeated, "hash").where(place != F.col("first"))
        .groupBy("id", "same", F.col("first.id").alias("of_id"), F.col("first.same").alias("of_same"),
                 shift.alias("shift"))
        .agg(F.min("first.line").alias("low"), F.max(F.col("first.line") + F.col("first.span")).alias("high"))
        .select("id", "same", "of_id", "of_same", "shift",
                F.greatest(F.col("low") - REACH, F.lit(0), -F.col("shift")).alias("from"),
                (F.col("high") + REACH + ROLL).alias("to")), "repeated-chunks")

    source = ["of_id", "of_same", "from", "to"]
    asked = pairs.groupBy(*source[:2]).agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    parts = let(lines_of(text), lambda lines: F.transform("parts", lambda p: F.struct(
        p["from"].alias("from"), p["to"].alias("to"),
        F.slice(lines, p["from"] + 1, p["to"] - p["from"]).alias("lines"))))
    earlier = (
        rows.withColumnsRenamed({"id": "of_id", "same": "of_same"}).join(asked, source[:2])
        .select("of_id", "of_same", F.explode(parts).alias("part"))
        .select("of_id", "of_same", "part.*").groupBy(*source).agg(F.first("lines").alias("lines"))
    )
    part = F.struct((F.col("from") + F.col("shift")).alias("at"), "lines")
    compared = pairs.join(earlier, source).groupBy("id", "same").agg(F.collect_list(part).alias("parts"))
    marked = rows.join(compared, ["id", "same"], "left")

    def passages(whole: Column) -> Column:
        found = let(lines_of(whole), lambda lines: in_characters(lines, merged(F.flatten(F.transform(
            "parts", lambda part: equal_stretches(lines, part["at"], part["lines"]))))))
        return F.filter(found, lambda s: is_passage(cut(whole, s["start"], s["end"])))

    def rest(whole: Column) -> Column:
        return let(passages(whole), lambda found: F.when(
            F.size(found) > 0, F.struct(without(whole, found).alias("text"), F.size(found).alias("passages"))))

    # Exploding one element keeps the optimizer from computing it again for each column.
    left = marked.select("held", F.explode(F.array(F.when(
        F.col("parts").isNotNull(), let(text, rest)))).alias("left"))
    return left.select(
        F.get("held", F.lit(0)).alias("row"),
        F.when(F.col("left").isNull(), text).otherwise(F.col("left.text")).alias("text"),
        F.coalesce("left.passages", F.lit(0)).alias("removed_chunks"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one.

    One row per document: ``doc_id``, ``text`` (what remains; NULL stays NULL) and
    ``removed_chunks``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("row.doc_id", "text", "removed_chunks")
