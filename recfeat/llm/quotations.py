"""Reconstruct chat threads from messages that quote each other and strip the quotes, using only Spark SQL.

Each paragraph and line is normalised, hashed and tagged with its quote level. A quoted hash is matched to the latest
earlier message that contains it unquoted, and a message is treated as a reply to the one it quotes most directly. The
first reply to a message continues its thread, so each thread is a linear reply chain; later replies start new threads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.hints import bind_once
from recfeat.llm.tables import empty_if_null
from recfeat.operators.ordering import with_sorted_position
from recfeat.workspace import Scratch, materialize

QUOTE_MARKS = r"^[ \t>]*+"
# Matches the attribution line that introduces a quote, in English, German, French and Spanish.
ATTRIBUTION = (
    r"(?iu)(?:\bwrote|\bwrites|\bschrieb[^:]{0,200}|a écrit ?|\bescribió):\s*$"
)
TURN_FORMAT = "<|%s|>\n%s\n"
UNKNOWN_ROLE = "unknown"
# Runs of consecutive replies are resolved by a window within blocks of this many messages, then by pointer jumping.
RUN_BLOCK = 65_536
# Occurrences of a passage are sorted within blocks of this many messages, to spread hot keys across tasks.
PASSAGE_BLOCK = 4_096


def build_conversations(
    messages: DataFrame, max_messages: int = 256, follow_unquoted: bool = True
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into threads, each in reply order.

    ``conv_id`` is the scope for quote lookups, such as one chat or a whole mailing list, and ``turn`` is the arrival
    order. A message that quotes no earlier message replies to the previous one, or starts a new thread if
    ``follow_unquoted`` is false. Returns one row per thread and ``part`` of up to ``max_messages`` messages:
    ``conv_id``, ``thread_id``, ``part``, ``n_messages``, ``n_quote_links``, the chat-formatted ``text``, and
    ``messages``, each with ``message_id``, ``reply_to``, ``turn``, ``role`` and its ``text`` without quotes.

    Every input row appears once. Null text becomes empty and a null role becomes ``unknown``. Null ids share one
    scope, null turns sort first, ties are broken by role and text, and duplicate rows become consecutive messages.
    Text is never truncated and extra columns are ignored. Empty input returns an empty result.
    """
    cleaned = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        empty_if_null("text").alias("text"),
    )
    with Scratch(messages.sparkSession) as scratch:
        numbered = with_sorted_position(
            cleaned, cleaned.columns, scratch
        ).withColumnRenamed("position", "message_id")
        replies = scratch.table(
            _resolve_replies(
                numbered, _resolve_quote_links(numbered, scratch), follow_unquoted
            ),
            "answers",
        )
        unquoted = numbered.withColumn("text", _strip_quotes())
        threaded = unquoted.join(replies, "message_id").join(
            _assign_threads(replies, scratch), "message_id"
        )

        # A reply always has a larger id than its parent, so sorting by id gives thread order.
        sorted_messages = F.sort_array(
            F.collect_list(F.struct("message_id", "reply_to", "turn", "role", "text"))
        )
        parts = threaded.groupBy(
            "conv_id", "thread_id", F.expr(f"depth div {max_messages}").alias("part")
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if("by_quote").alias("n_quote_links"),
            sorted_messages.alias("messages"),
        )
        turns = F.transform(
            "messages",
            lambda message: F.format_string(TURN_FORMAT, message.role, message.text),
        )
        return materialize(parts, "conversations").withColumn(
            "text", F.array_join(turns, "")
        )


def _lines_with_quote_level() -> Column:
    """Split ``text`` into lines, each with its quote ``level``."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct(
            (F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))).alias("level"),
            line.alias("line"),
        )

    return F.transform(
        F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n"), parse_line
    )


def _strip_quotes() -> Column:
    """Remove quoted lines and attribution lines from ``text``. Text without quotes is left unchanged."""

    def drop_quoted_lines(lines: Column) -> Column:
        unquoted_lines = F.filter(
            lines, lambda line: (line.level == 0) & ~line.line.rlike(ATTRIBUTION)
        )
        trimmed = F.btrim(F.array_join(unquoted_lines["line"], "\n"), F.lit("\n"))
        return F.when(F.exists(lines, lambda line: line.level > 0), trimmed).otherwise(
            F.col("text")
        )

    return bind_once(_lines_with_quote_level(), drop_quoted_lines)


def _extract_passages() -> Column:
    """Extract ``level`` and ``words`` for every line and paragraph, so both partial and re-wrapped quotes match."""

    def normalise_line(line: Column) -> Column:
        words = F.regexp_replace(F.lower(line.line), r"[^\p{L}\p{N}]+", "")
        return F.struct(line.level.alias("level"), words.alias("words"))

    def append_paragraphs(lines: Column) -> Column:
        def is_paragraph_start(index: Column) -> Column:
            line = F.get(lines, index)
            previous_line = F.get(lines, index - 1)
            return ~line.level.eqNullSafe(previous_line.level) | (
                previous_line.words == ""
            )

        def build_paragraphs(bounds: Column) -> Column:
            def build_paragraph(index: Column) -> Column:
                start = F.get(bounds, index - 1)
                end = F.get(bounds, index)
                words = F.array_join(
                    F.slice(lines, start + 1, end - start)["words"], ""
                )
                return F.struct(
                    F.get(lines, start).level.alias("level"), words.alias("words")
                )

            return F.transform(
                F.sequence(F.lit(1), F.size(bounds) - 1), build_paragraph
            )

        return F.concat(
            lines,
            bind_once(
                F.filter(F.sequence(F.lit(0), F.size(lines)), is_paragraph_start),
                build_paragraphs,
            ),
        )

    return bind_once(
        F.transform(_lines_with_quote_level(), normalise_line), append_paragraphs
    )


def _resolve_quote_links(numbered: DataFrame, scratch: Scratch) -> DataFrame:
    """Pick each message's ``quoted`` source, ranked by lowest quote level, then longest total match, then recency.

    If several messages contain the same passage unquoted, the latest one before the quote is the source.
    """
    passages = numbered.select(
        "conv_id", "message_id", F.inline(_extract_passages())
    ).filter("words != ''")
    hashed = passages.withColumns(
        {"passage": F.xxhash64("conv_id", "words"), "length": F.length("words")}
    )
    hashed = scratch.table(hashed.drop("words"), "passages")
    return (
        _with_quote_source(hashed)
        .filter("level > 0 AND quoted IS NOT NULL")
        .groupBy("message_id", "level", "quoted")
        .agg(F.sum("length").alias("length"))
        .groupBy("message_id")
        .agg(
            F.max(F.struct(-F.col("level"), "length", "quoted"))["quoted"].alias(
                "quoted"
            )
        )
    )


def _with_quote_source(occurrences: DataFrame) -> DataFrame:
    """Add ``quoted``, the latest earlier message in the same ``conv_id`` with the ``passage`` at level 0, if any.

    Each block containing a passage gets an extra level-0 row that carries forward the latest source in earlier blocks.
    """
    latest_source = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    preceding_frame = Window.rangeBetween(Window.unboundedPreceding, -1)
    cross_block_window = preceding_frame.partitionBy("passage", "conv_id").orderBy(
        "block"
    )
    in_block_window = preceding_frame.partitionBy(
        "passage", "conv_id", "block"
    ).orderBy("message_id")

    with_block = occurrences.withColumn(
        "block", F.expr(f"message_id div {PASSAGE_BLOCK}")
    )
    carried_forward = (
        with_block.groupBy("passage", "conv_id", "block")
        .agg(latest_source.alias("message_id"))
        .withColumns(
            {
                "message_id": F.max("message_id").over(cross_block_window),
                "level": F.lit(0),
            }
        )
        .filter("message_id IS NOT NULL")
    )
    return with_block.unionByName(carried_forward, allowMissingColumns=True).withColumn(
        "quoted", latest_source.over(in_block_window)
    )


def _resolve_replies(
    numbered: DataFrame, quote_links: DataFrame, follow_unquoted: bool
) -> DataFrame:
    """Return each message's parent, if any, as ``reply_to``, and whether a quote identified it as ``by_quote``."""
    first_messages = numbered.groupBy("conv_id").agg(
        F.min("message_id").alias("message_id"), F.lit(True).alias("opens")
    )
    previous_id = F.when(
        F.lit(follow_unquoted) & F.col("opens").isNull(), F.col("message_id") - 1
    )
    return (
        numbered.select("message_id")
        .join(quote_links, "message_id", "left")
        .join(first_messages, "message_id", "left")
        .withColumns(
            {
                "reply_to": F.coalesce("quoted", previous_id),
                "by_quote": F.isnotnull("quoted"),
            }
        )
        .select("message_id", "reply_to", "by_quote")
    )


def _assign_threads(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each message's ``thread_id`` (the id of the thread's root message) and its ``depth`` below the root.

    Uses pointer jumping: each message points to an ancestor, and each iteration doubles the jump until the pointer
    reaches the root (``arrived``).
    """
    message_id = F.col("message_id")
    ancestor_id = F.col("up")
    first_replies = (
        replies.filter("reply_to IS NOT NULL")
        .groupBy("reply_to")
        .agg(F.min(message_id))
        .toDF("up", "message_id")
    )
    is_run_start = (
        ancestor_id.isNull()
        | (ancestor_id != message_id - 1)
        | (message_id % RUN_BLOCK == 0)
    )
    pointer = F.struct(
        F.coalesce(ancestor_id, message_id).alias("up"),
        (message_id - ancestor_id.isNotNull().cast("int")).alias("zero"),
        ancestor_id.isNull().alias("arrived"),
    )
    block_window = Window.partitionBy(F.expr(f"message_id div {RUN_BLOCK}")).orderBy(
        message_id
    )
    pointers = (
        replies.select(message_id)
        .join(first_replies, "message_id", "left")
        .select(
            message_id,
            F.last(F.when(is_run_start, pointer), ignorenulls=True)
            .over(block_window)
            .alias("run"),
        )
        .selectExpr(
            "message_id", "run.up", "message_id - run.zero AS depth", "run.arrived"
        )
    )
    pointers = scratch.table(pointers, "pointers")
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        joined = unresolved.drop("arrived").join(
            pointers.toDF("up", "further", "more", "arrived"), "up"
        )
        updated = joined.selectExpr(
            "message_id", "further AS up", "depth + more AS depth", "arrived"
        )
        pointers, previous_pointers = (
            scratch.table(updated.union(pointers.filter("arrived")), "pointers"),
            pointers,
        )
        scratch.drop(previous_pointers)
    return pointers.select("message_id", ancestor_id.alias("thread_id"), "depth")
