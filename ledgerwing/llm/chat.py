"""Format conversation turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.expressions import let, text_or_empty
from ledgerwing.llm.joins import lookup_join
from ledgerwing.sources.workspace import checkpoint

TURNS_PER_PART = 256
# Parts are sorted in runs of this size, so no task receives every part of a long conversation.
PARTS_PER_RUN = 4096


@dataclass(frozen=True)
class ChatTemplate:
    r"""Control tokens that delimit chat messages.

    A message consists of ``start``, the role, each turn prefixed by ``text``, ``end`` and a newline.

    A control token inside a role or text is escaped with a backslash after its ``<``, even if it is
    already escaped: ``</turn>`` becomes ``<\/turn>``. Nothing else is changed.
    """

    start: str = "<turn>"
    text: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        tokens = set(astuple(self))
        if len(tokens) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", token) for token in tokens
        ):
            raise ValueError(
                f"Expected three different control strings like <name>, got {self}"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return F.regexp_replace(text, f"<{self._before_name}", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return F.regexp_replace(text, rf"<\\{self._before_name}", "<")

    @property
    def _before_name(self) -> str:
        names = "|".join(re.escape(token[1:]) for token in astuple(self))
        return rf"(?=\\*+(?:{names}))"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.

    Returns ``conv_id``, ``part``, ``open_role``, ``formatted`` and ``loss_spans``: the ``start``
    (zero-based, in code points) and ``length`` of each text from a trained role. Consecutive turns
    with the same role are merged into one message but remain delimited within it.

    Each part covers ``turns_per_part`` turn numbers, so a very long conversation is distributed
    across rows and tasks. Concatenating its parts in order gives the same text for any part size.
    ``open_role`` is the message's role if the part starts mid-message, and null otherwise.

    Null roles and texts are treated as empty, and null ``conv_id`` values form one conversation.
    Turns with a null number sort last, in a null part. Ties are broken by role and text, and
    duplicate rows are retained.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text_or_empty().alias("text"))
    part_turns = turns.select(
        "conv_id", _part_index(turns_per_part), turn.alias("turn")
    )
    with_boundaries = part_turns.unionByName(
        checkpoint(_find_part_boundaries(part_turns)), allowMissingColumns=True
    )
    parts = with_boundaries.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.max("open_role").alias("open_role"),
        F.bool_or(F.col("goes_on").eqNullSafe(True)).alias("goes_on"),
    )
    rendered = let(
        let(
            _pieces(
                _group_turns_into_messages(F.col("turns")), template, trained_roles
            ),
            _strip_continuation_markers,
        ),
        lambda pieces: F.struct(
            F.concat_ws("", pieces.text).alias("formatted"),
            _compute_loss_spans(pieces).alias("loss_spans"),
        ),
    )
    return parts.select("conv_id", "part", "open_role", F.inline(F.array(rendered)))


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn.

    To parse a part on its own, also pass its ``open_role``.
    """

    def fields_to_turns(fields: Column) -> Column:
        role = fields[0].alias("role")
        return F.transform(
            _array_tail(fields), lambda text: F.struct(role, text.alias("text"))
        )

    def parse_fields(message: Column) -> Column:
        escaped = F.split(
            F.substring_index(message, template.end, 1), re.escape(template.text)
        )
        return F.transform(escaped, template.unescape)

    if open_role is not None:
        header = F.concat(F.lit(template.start), template.escape(open_role))
        formatted = F.concat_ws("", header, formatted)
    messages = _array_tail(F.split(formatted, re.escape(template.start)))
    return F.flatten(F.transform(F.transform(messages, parse_fields), fields_to_turns))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without separators."""
    span_texts = F.transform(
        spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return F.concat_ws("", F.transform(span_texts, template.unescape))


def audit_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compute checksums of a format/parse round trip, for comparison with the source.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (of the loss spans' text), and ``formatted_chars``.
    Partial SHA-256 digests cannot be merged, so unlike ``format_chats`` this has to aggregate the
    parsed content of a multi-part conversation into a single row.
    """
    parsed = F.col("read")
    formatted = F.col("formatted")
    lines = F.transform(
        parsed, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = format_chats(turns, template, turns_per_part=turns_per_part)
    content = F.struct(
        F.isnull("part"),
        "part",
        F.size(parsed).cast("bigint").alias("n_turns"),
        F.length(formatted).cast("bigint").alias("n_chars"),
        F.concat_ws("", lines).alias("lines"),
        extract_loss_text(formatted, F.col("loss_spans"), template).alias("loss"),
    )
    join_key = F.xxhash64("conv_id").alias("key")
    contents = parts.withColumn(
        "read", parse_turns(formatted, template, F.col("open_role"))
    )
    contents = contents.select("conv_id", join_key, content.alias("content"))
    part_counts = (
        turns.select(join_key, _part_index(turns_per_part))
        .distinct()
        .groupBy("key")
        .count()
    )
    multi_part_keys = checkpoint(part_counts.filter("count > 1").select("key"))
    single_part = lookup_join(
        contents, multi_part_keys, ["key"], "left_anti", "content.part"
    )
    multi_part = lookup_join(
        contents, multi_part_keys, ["key"], "left_semi", "content.part"
    )
    conversations = single_part.select(
        "conv_id", F.array("content").alias("parts")
    ).union(multi_part.groupBy("conv_id").agg(F.sort_array(F.collect_list("content"))))
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        _array_sum("parts.n_turns").alias("n_turns"),
        F.sha2(F.concat_ws("", "parts.lines"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        _array_sum("parts.n_chars").alias("formatted_chars"),
    )


def _part_index(turns_per_part: int) -> Column:
    return F.call_function("div", F.col("turn"), F.lit(turns_per_part)).alias("part")


def _find_part_boundaries(part_turns: DataFrame) -> DataFrame:
    """Find parts that start mid-message (``open_role``) or end mid-message (``goes_on``).

    Neighbours are resolved within each run of parts first, then across run boundaries.
    """

    def with_neighbour_roles(parts: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy("conv_id", partition_key).orderBy(
            F.asc_nulls_last("part")
        )
        roles = {
            "before": F.lag("last").over(window),
            "after": F.lead("first").over(window),
        }
        return parts.withColumns(
            {side: F.coalesce(side, role) for side, role in roles.items()}
        )

    sort_key = F.struct("turn.turn", "turn.role")
    null_role = F.lit(None).cast("string")
    boundary_roles = F.min(sort_key).role.alias("first"), F.max(sort_key).role.alias(
        "last"
    )
    parts = part_turns.groupBy("conv_id", "part").agg(*boundary_roles)
    parts = parts.withColumns({"before": null_role, "after": null_role})
    parts = with_neighbour_roles(parts, F.expr(f"part div {PARTS_PER_RUN}"))
    is_interior = F.isnotnull("before") & F.isnotnull("after")
    boundaries = with_neighbour_roles(parts, F.when(is_interior, F.col("part"))).select(
        "conv_id",
        "part",
        F.when(F.col("before") == F.col("first"), F.col("first")).alias("open_role"),
        (F.col("last") == F.col("after")).alias("goes_on"),
    )
    return boundaries.filter(F.isnotnull("open_role") | F.col("goes_on"))


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _group_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.get(messages, F.size(messages) - 1)
        same_role = last.role == turn.role
        texts = F.when(same_role, F.array_append(last.texts, turn.text)).otherwise(
            F.array(turn.text)
        )
        preceding = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        return F.array_append(
            preceding, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _pieces(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return the formatted text's pieces in order, flagged ``trained`` if included in the loss."""

    def make_piece(text: Column | str, is_trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(is_trained).alias("trained"))

    def render_message(message: Column) -> Column:
        is_trained = message.role.isin(*trained_roles)
        delimiter = make_piece(template.text)
        texts = F.transform(message.texts, template.escape)
        body = F.transform(
            texts, lambda text: F.array(delimiter, make_piece(text, is_trained))
        )
        header = F.array(
            make_piece(template.start), make_piece(template.escape(message.role))
        )
        return F.concat(
            header, F.flatten(body), F.array(make_piece(template.end + "\n"))
        )

    return F.flatten(F.transform(messages, render_message))


def _strip_continuation_markers(pieces: Column) -> Column:
    """Keep a multi-part message's header only in its first part, and its end token in its last."""
    n_leading = 2 * F.isnotnull("open_role").cast("int")
    n_trailing = F.col("goes_on").cast("int")
    return F.slice(pieces, n_leading + 1, F.size(pieces) - n_leading - n_trailing)


def _compute_loss_spans(pieces: Column) -> Column:
    def update_state(state: Column, piece: Column) -> Column:
        length = F.length(piece.text)
        span = F.struct(state.offset.alias("start"), length.alias("length"))
        spans = F.when(piece.trained, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct((state.offset + length).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(pieces, initial_state, update_state).spans
