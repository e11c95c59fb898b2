"""Token counts of the sections of a document.

A section's tokens cannot be counted by encoding it alone, since tokens depend on
the text around them.  So every document is encoded once as a whole, each token
gets its byte span from the lengths of the tokens before it, and the spans are
joined with those of the sections.

Rule for a token that crosses a boundary: it belongs to the section in which it
starts.  Thus each token is counted exactly once, and the counts of a document's
sections add up to the tokens of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.bpe import codec, rank_file
from loadcurve.llm.tables import read_table
from loadcurve.llm.words import slices, text_bytes

SCHEMA = ("doc_id long, section int, byte_start long, byte_end long, n_tokens long, "
          "n_crossing long")


def section_token_counts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokens of each line of each text.

    A section is a line with its newline; text after the last newline is one too.
    Returns per section: ``doc_id``, ``section`` (from 0), the bytes it spans,
    ``n_tokens`` that start in it, and ``n_crossing``, how many of these end in a
    later section.  A null or empty text has one section without tokens, so no
    document is missing.
    """
    ranks = rank_file(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = codec(ranks)
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            texts = batch.column("text").to_pylist()
            parts = []
            for i, text in enumerate(texts):
                own = data[offsets[i]:offsets[i + 1]]
                edges = np.flatnonzero(own == 10) + 1
                if len(edges) == 0 or edges[-1] != len(own):
                    edges = np.append(edges, len(own))
                ends = np.cumsum(run.token_lengths[run.encode(text)])
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                section = np.searchsorted(edges, starts, side="right")
                crossing = ends > edges[section] if len(ends) else np.zeros(0, dtype=bool)
                n = len(edges)
                parts.append((n, np.concatenate([[0], edges[:-1]]), edges,
                              np.bincount(section, minlength=n),
                              np.bincount(section[crossing], minlength=n)))
            sizes = np.array([p[0] for p in parts])
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(texts)), sizes)))
            columns = [np.concatenate([p[k] for p in parts]) for k in range(1, 5)]
            number = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["doc_id", "section", "byte_start", "byte_end", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)


def corpus_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of the corpus, to see where a token budget goes."""
    return section_token_counts(read_table(spark, folder, "documents"))
