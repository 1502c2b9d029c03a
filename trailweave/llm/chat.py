"""Convert raw chat transcripts into canonical training text.

Transcripts mark speakers in many ways ("User:", "### Assistant", "[10:02] Maya:"), omit markers,
and contain false positives such as "Note: ...", so lines cannot be classified in isolation. A
hidden Markov model scores markers, layout and role order, and Viterbi decoding over all lines
recovers the turns. Each transcript is one document, so formatting needs no shuffle.

A table of turns (``conv_id, turn, role, text``) goes through the same model after one shuffle. Its
rows define turn boundaries, and ``role`` acts as the speaker marker. Rows are sorted by ``turn``
(nulls last), then role and text. Duplicate rows count as one turn, null text is treated as empty,
rows with a null ``conv_id`` are dropped, and other columns are ignored.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trailweave.llm.corpus import (
    sum_partition_arrays,
    map_batches,
    repartition_for_compute,
)
from trailweave.llm.kernels import transcripts as kernel
from trailweave.llm.kernels.transcripts import (
    CHAT_TYPE,
    CONVERSATION_SCHEMA,
    COUNTS_SHAPE,
    Model,
)

FIT_TURNS = 20_000

_TEXT = "binary(coalesce(text, ''))"


def fit_transcript_model(labelled: DataFrame) -> Model:
    """Fit a model from transition and feature counts over all ``text, openings`` rows.

    ``openings`` lists each turn's zero-based ``line`` and its ``role``. Turns whose role is null or
    not ``system``, ``user`` or ``assistant`` are skipped. With no valid turns, the model is uniform.
    """
    df = labelled.selectExpr(f"{_TEXT} AS text", "openings")
    return Model.from_counts(
        sum_partition_arrays(df, kernel.count_events, COUNTS_SHAPE)
    )


def format_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """Parse each row's ``text`` into ``turns``, ``rendered`` and ``assistant_spans`` columns.

    ``turns`` holds each turn's ``role`` and ``text``, stripped of its marker and surrounding
    whitespace. ``rendered`` is the ChatML output, and ``assistant_spans`` lists its character ranges
    to train on. Null, empty or blank transcripts have no turns; those without markers get the most
    likely roles. No id column is required, and all rows and other columns are preserved.
    """

    @F.arrow_udf(from_arrow_type(CHAT_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return kernel.format_chats(texts, model)

    chat = parse(F.expr(_TEXT))
    return transcripts.withColumns({name: chat[name] for name in CHAT_TYPE.names})


def fit_conversation_model(
    conversations: DataFrame, fit_turns: int = FIT_TURNS
) -> Model:
    """Fit a model on the turns that have a known role.

    Samples whole conversations totalling about ``fit_turns`` turns.
    """
    unit_hash = f"abs(xxhash64(bigint(conv_id)) / {2**63}D)"
    sample = _partition_and_sort_turns(
        conversations.where(f"{unit_hash} * {conversations.count()} <= {fit_turns}")
    )
    return Model.from_counts(
        sum_partition_arrays(sample, kernel.count_conversation_events, COUNTS_SHAPE)
    )


def format_conversations(conversations: DataFrame, model: Model) -> DataFrame:
    """Return ``conv_id, n_inferred, turns, rendered, assistant_spans`` for each conversation.

    Each conversation produces one row regardless of length. Known ``role`` aliases, such as "human"
    or "Bot", are trusted, and the model infers the role of the other ``n_inferred`` turns. Text is
    unchanged, except that a row without a role may be parsed as a raw transcript, which strips its
    markers. Empty input produces no rows.
    """
    return map_batches(
        _partition_and_sort_turns(conversations),
        kernel.format_conversations,
        CONVERSATION_SCHEMA,
        model,
    )


def _partition_and_sort_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "trim(make_valid_utf8(coalesce(role, ''))) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"
    return repartition_for_compute(turns, "conv_id").sortWithinPartitions(*sort_keys)
