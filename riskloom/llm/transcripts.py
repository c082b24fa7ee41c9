"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Speaker markers vary in style, may use names that don't indicate a role, may be missing, and may be
quoted inside a message. A hidden Markov model combines markers, gaps and line shape with role
transition probabilities, and Viterbi decoding assigns a role to each line.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import Batches, map_texts
from riskloom.llm.kernels.speaker_model import SHAPE, SpeakerModel
from riskloom.llm.kernels.words import decode_texts

_TURNS_SCHEMA = "array<struct<role:string, text:string>>"


def fit_speaker_model(
    transcripts: DataFrame, iterations: int = 2, prior_lines: float = 200
) -> SpeakerModel:
    """Fit the speaker model to the ``transcript`` column with unsupervised Viterbi training.

    Each iteration decodes every transcript and aggregates a few hundred counts. With no iterations
    or no rows, returns the prior, which has a weight of ``prior_lines`` lines per state.
    """
    texts = transcripts.select(F.col("transcript").cast("string"))
    model = SpeakerModel.from_counts(np.zeros(SHAPE), prior_lines)
    for _ in range(iterations):
        partial_counts = texts.mapInArrow(
            partial(_compute_training_counts, model), "cell bigint, count bigint"
        )
        counts = np.zeros(SHAPE)
        for cell, count in partial_counts.groupBy("cell").sum("count").collect():
            counts.flat[cell] = count
        model = SpeakerModel.from_counts(counts, prior_lines)
    return model


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Replace ``transcript`` with ``turns`` and ``chat`` columns, without deduplicating rows.

    Each turn has a ``role`` (system, user or assistant) and its ``text`` with the marker removed.
    Null or blank transcripts yield no turns and an empty chat; long ones are decoded in full, in
    linear time. Existing ``turns`` and ``chat`` columns are overwritten and all other columns are
    preserved. No shuffle is required.
    """
    turns = map_texts(
        partial(_parse_transcripts, model), _TURNS_SCHEMA, F.col("transcript")
    )
    parsed = transcripts.withColumn("turns", turns).drop("transcript")
    return parsed.withColumn("chat", render_turns(F.col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the text by inserting a space."""

    def render_turn(turn: Column) -> Column:
        text = F.replace(turn["text"], F.lit("<|im_"), F.lit("<| im_"))
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return F.array_join(F.transform(turns, render_turn), "")


def _compute_training_counts(model: SpeakerModel, batches: Batches) -> Batches:
    counts = np.zeros(SHAPE, np.int64)
    for batch in batches:
        counts += sum(map(model.count, decode_texts(batch["transcript"])))
    yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})


def _parse_transcripts(model: SpeakerModel, transcripts: pa.Array) -> pa.Array:
    turns = [model.turns(transcript) for transcript in decode_texts(transcripts)]
    return pa.array(
        turns, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    )
