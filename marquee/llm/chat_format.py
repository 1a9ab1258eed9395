"""Conversations as training text with turn marks and a loss mask.

``<|im_start|>role``, a line break, the text and ``<|im_end|>`` make a message.
Adjacent turns of one role share a message and are parted by ``<|im_part|>``.
Only assistant texts count for the loss. Inside texts every ``<|`` gets a
backslash, and ``<\\|`` one more, so no text can forge a mark and the original
comes back exactly; roles are URL-encoded for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(<conv_col>, formatted, segments)``: one row for each conversation.

    ``segments`` is an array of ``(text, in_loss)`` that join to ``formatted``.
    Turns follow ``turn_col``, null first; equal numbers go by role, then text, and
    repeated rows are repeated turns. A null text or role is empty. Rows without a
    conversation id form one conversation. A conversation becomes a single value,
    so it has to fit in memory. Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("t"))
    t = F.col("t")
    starts = F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (t[i]["role"] != F.get(t, i - 1)["role"]))
    runs = sorted_turns.select(conv_col, "t", starts.alias("starts"))
    messages = F.transform("starts", lambda s, k: F.slice(
        "t", s + 1, F.coalesce(F.get(F.col("starts"), k + 1), F.size("t")) - s))
    runs = runs.select(conv_col, messages.alias("messages"))
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("in_loss"))
    no = F.lit(False)

    def segments(message: Column) -> Column:
        role = message[0]["role"]
        texts = F.flatten(F.transform(message, lambda x, i: F.array(
            piece(F.when(i == 0, F.lit("")).otherwise(F.lit(PART)), no),
            piece(escape_marks(x["text"]), role == LEARNED_ROLE))))
        head = F.array(piece(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")), no))
        return F.concat(head, texts, F.array(piece(F.lit(END), no)))

    return (runs.select(conv_col, F.flatten(F.transform("messages", segments)).alias("segments"))
            .select(conv_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation, an array of ``(role, text)``."""
    bodies = F.split(formatted, r"<\|im_end\|>\n")
    bodies = F.slice(bodies, 1, F.size(bodies) - 1)
    role = lambda m: F.url_decode(F.substring_index(F.replace(m, F.lit(START), F.lit("")), "\n", 1))
    texts = lambda m: F.split(F.regexp_replace(m, r"^[^\n]*\n", ""), r"<\|im_part\|>")
    return F.flatten(F.transform(bodies, lambda m: F.transform(texts(m), lambda x: F.struct(
        role(m).alias("role"), unescape_marks(x).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of every conversation, read back from its formatted text."""
    done = format_conversations(turns)
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                       lambda s: unescape_marks(s["text"])), "")
    read = done.select("conv_id", F.size(read_turns(F.col("formatted"))).cast("bigint").alias("n_turns"),
                       read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
    return read.select("conv_id", "n_turns", F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
