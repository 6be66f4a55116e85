"""Token counts under a unigram model, with one dynamic programme for all words.

The distinct words of a task form a trie.  The best segmentation of a prefix
does not depend on what follows it, so its forward score is computed once for
all words that share the prefix.  A word's token count is stored where it ends.
Going through the words in sorted order visits the trie depth first, so only
the current branch is held in memory.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: The mark that stands for the space before a word.
SPACE = "▁"
#: Distinct words that a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece vocabulary, by Zipf's law over their rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


def trie_counts(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of tokens in each word's best segmentation; of equal scores, the one with fewer tokens.

    A character outside the vocabulary falls back to its UTF-8 bytes, one token each.
    """
    longest = max(map(len, scores), default=1)
    fallback = min(scores.values(), default=0.0) - 10.0
    forward = [(0.0, 0)]  # per prefix length of the current branch: score and minus the tokens
    counts, last = {}, ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del forward[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = forward[end - 1]
            best = (score + size * fallback, tokens - size)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = forward[start]
                    if (score + piece, tokens - 1) > best:
                        best = (score + piece, tokens - 1)
            forward.append(best)
        counts[word] = -forward[-1][1]
        last = word
    return counts


def _counted(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = unigram_scores(model_file), {}
        for batch in batches:
            totals, words_in = [], []
            for first in range(0, batch.num_rows, 256):
                texts = [(t or "").split() for t in batch.column("text").slice(first, 256).to_pylist()]
                new = set().union(*texts).difference(known)
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known, new = {}, set().union(*texts)
                marked = trie_counts((SPACE + word for word in new), scores)
                known.update((word[1:], count) for word, count in marked.items())
                totals += [sum(map(known.__getitem__, words)) for words in texts]
                words_in += map(len, texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words_in, pa.int64()),
                                              pa.array(totals, pa.int64())], names=["doc_id", "n_words", "n_tokens"])
    return run


def unigram_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens for every row of ``docs`` (doc_id, text).

    Words are separated by white space, and each carries its leading space as in
    sentencepiece.  ``model_file`` is a sentencepiece model, of which only the vocabulary
    and its order are used.  A null, empty or blank text has no tokens.  Repeated rows
    are each counted.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_counted(model_file), "doc_id bigint, n_words bigint, n_tokens bigint")


def document_token_counts(spark, folder: str) -> DataFrame:
    """Unigram token counts of all ``documents``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), model)
