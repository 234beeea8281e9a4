"""Token counts of whole texts for a SentencePiece BPE model, without token ids.

No piece of such a model has a space after another character, so a text's
tokens are those of its pre-tokens: each run of spaces with the characters up
to the next one. Every distinct pre-token is encoded once and joined to its
frequency in each document; the count is the sum of the products.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how the model writes a space
PRE_TOKEN = re.compile(" +[^ ]*")
#: Pre-tokens a Python worker remembers before it starts anew.
REMEMBERED = 700_000


class PieceCounts(dict):
    """Tokens by pre-token, written without its first space; filled when first asked."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words; their texts can't be counted by pre-token")

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pre_token] = count = len(self.model.encode(pre_token)) if pre_token else 1
        return count

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            frequency = Counter(x[1:] for x in PRE_TOKEN.findall(" " + text))
        else:
            frequency = Counter(text.split(" "))
        return sum(n * self[pre_token] for pre_token, n in frequency.items())


_counts: dict[str, PieceCounts] = {}


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_tokens, over_limit.

    ``model`` is the path of a BPE model without normalisation, on every
    executor; by default the file in TOKENIZER_DIR. Begin and end tokens are not
    counted. A null text is empty and has no tokens. Null and repeated ids stay
    as they are, and other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
        pieces = _counts.get(path) or _counts.setdefault(path, PieceCounts(path))
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = pa.array([pieces.of_text(x.as_py()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()), tokens], [id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text_")).mapInArrow(
        counted, f"`{id_col}` {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
