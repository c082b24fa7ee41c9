"""A Hugging Face ``tokenizers`` tokenizer, broadcast to the executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.kernels.encoder import Encoder, supports_piecewise_encoding
from riskloom.llm.kernels.ragged import Ragged
from riskloom.llm.kernels.words import chunks


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes each text as token ids followed by ``end_id``. Null texts are treated as empty."""

    shared: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int, specials_as_text: bool = False
    ) -> DocumentTokenizer:
        """Load and broadcast a tokenizer JSON file, whose size is independent of the corpus.

        Only the driver needs the file. No special tokens are added, and truncation and padding
        are disabled. A special token that appears literally in a text maps to its id, unless
        ``specials_as_text`` is set, in which case it is encoded as ordinary text.
        """
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        piecewise = supports_piecewise_encoding(
            _parse_tokenizer(tokenizer_json, specials_as_text)
        )
        payload = {
            "tokenizer": (tokenizer_json, specials_as_text),
            "piecewise": piecewise,
        }
        return cls(spark.sparkContext.broadcast(payload), end_id)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode one or more texts as uint32 token ids. Call this from within a task."""
        encoder = self._encoder()
        ids = Ragged.concatenate(
            encoder.encode(texts[chunk]) for chunk in chunks(texts)
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _encoder(self) -> Encoder:
        """Return the worker's encoder, stored on the broadcast value so tasks reuse its cache."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            # Disable tokenizer parallelism, since each task has only one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(
                _parse_tokenizer(*worker_state["tokenizer"]), worker_state["piecewise"]
            )
        return worker_state["encoder"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _parse_tokenizer(tokenizer_json: str, specials_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
