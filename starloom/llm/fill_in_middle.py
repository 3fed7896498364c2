"""Documents rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.arrow import as_bytes, column, small

#: What a text may be cut between: lines with their line break.
LINE = r"[^\n]*\n|[^\n]+"
#: Marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Of 100 documents, how many are rearranged, and how many of those have the suffix first.
RATE, SUFFIX_FIRST = 100, 50
_RESULTS = "n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the document's id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, unit: str = LINE,
              marks: tuple[str, str, str] = MARKS, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with each whole text cut in three and put in another order.

    Two cuts, drawn from the id, fall between the ``n`` units of the text, so
    any of the three parts may be empty.  ``form`` says what ``output`` holds:

    * ``psm``: prefix, suffix, middle, each behind its mark;
    * ``spm``: suffix, prefix, middle, each behind its mark;
    * ``plain``: the text as it is, if it is empty, already holds a mark, or
      isn't among the ``rate`` per cent that are rearranged.

    ``prefix_chars`` and ``middle_chars`` are code points, null for plain texts.
    A null text counts as empty, a null id draws as the empty text does, rows
    that share an id draw alike, and columns named like the results are replaced.
    ``unit`` must match every text when repeated.
    """
    results = T._parse_datatype_string(_RESULTS)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in results.names])
    names = docs.columns
    lower = [c.lower() for c in names]
    id_at, text_at = lower.index(id_col.lower()), lower.index(text_col.lower())
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    schema = T.StructType([*inner.schema.fields, *results.fields])
    before_prefix, before_suffix, before_middle = marks

    def form(doc_id, text: str, ends: list[int]) -> tuple:
        one, two, chosen, order = draws(seed, doc_id)
        n = len(ends)
        if not text or any(m in text for m in marks) or chosen % 100 >= rate:
            return n, "plain", None, None, text
        a, b = sorted((one % (n + 1), two % (n + 1)))
        cut, resume = (ends[i - 1] if i else 0 for i in (a, b))
        prefix, middle, suffix = before_prefix + text[:cut], before_middle + text[cut:resume], before_suffix + text[resume:]
        if order % 100 < suffix_first:
            return n, "spm", cut, resume - cut, suffix + prefix + middle
        return n, "psm", cut, resume - cut, prefix + suffix + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The group keeps the end of every unit it has matched; the possessive repeat keeps nothing else.
        units = regex.compile(f"({unit})*+")
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for b in small(batches):
            texts = [t.decode("utf-8", "replace") for t in as_bytes(b.column(text_at))]
            rows = [form(i, t, units.fullmatch(t).ends(1)) for i, t in zip(b.column(id_at).to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, zip(*rows), kinds)], names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*names, *results.names)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before ``rearrange``; no part holds a mark, so the marks alone tell the parts."""
    part = F.split(output, "|".join(map(regex.escape, marks)))
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def restore(rows: DataFrame, output_col: str = "output", form_col: str = "form",
            marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``rows`` with ``restored``, the original text of each output; a null output gives null."""
    return rows.withColumn("restored", restored(column(rows, output_col), column(rows, form_col), marks))
