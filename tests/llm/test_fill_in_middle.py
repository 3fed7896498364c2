import re
from hashlib import sha256

from starloom.llm.fill_in_middle import rearrange, restore


def brute(doc_id, text, rate):
    """The same by loops over lines."""
    text = text or ""
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


# Made-up texts: all kinds of line ends, marks and parts of marks, long lines, null and repeated ids.
TEXTS = [None, "", "a", "\n", "\n\n\n", "a\r\nb", "é\n狐狸\n🦊 fox", "has <M> inside", "almost <P\n>\n<S\n>", "x" * 200_000 + "\ny",
         "line\n" * 20_000, "<\n<\n<", "S>\nP>"]
ROWS = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, "a\nb\nc"), (3, "same id\nother text")]


def test_matches_brute_force_and_comes_back_whole(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'old' as FORM", "5 as c0").repartition(3)
    for rate in (100, 40):
        out = restore(rearrange(df, rate=rate))
        assert out.columns == ["doc_id", "text", "c0", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
        got = out.collect()
        assert len(got) == len(ROWS)
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute(r.doc_id, r.text, rate)
            assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_other_units(spark):
    df = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert rearrange(df.limit(0)).count() == 0
    row = restore(rearrange(df, unit=r"\S+\s*", marks=("[a]", "[b]", "[c]"))
                  , marks=("[a]", "[b]", "[c]")).first()
    assert row.n == 3 and row.restored == "one two three" and "[b]" in row.output
