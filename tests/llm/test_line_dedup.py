import re
from collections import defaultdict

from starloom.llm.line_dedup import drop_shared_lines

WS = " \t\n\v\f\r"


def brute(docs, min_docs=3, min_chars=20):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WS))

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_brute_force_on_odd_texts(spark):
    notice = "All rights reserved by the owners"
    docs = [
        (1, f"{notice}\nfirst text\n{notice}"), (2, f"  {notice.upper()}\t\nsecond"), (3, f"x\n{notice}\r\n{notice}"),
        (4, None), (5, ""), (6, "\n\n"), (7, "é" * 19), (8, "é" * 19 + "\n" + "É" * 20), (9, "É" * 20), (10, "É" * 20),
        (11, "é" * 20), (12, "é" * 19), (13, "short\n" * 30000 + notice), (14, "a line that two documents hold"),
        (15, "a line that two documents hold"), (16, " " + "b" * 25), (17, "b" * 25), (18, "b" * 25),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(df).collect()}
    assert got == brute(docs)


def test_null_and_repeated_ids_clashing_names_and_empty_tables(spark):
    line = "the same long line in every document"
    rows = [(None, line, 7, 1), (4, line, 7, 2), (4, line, 7, 3), (9, f"{line}\nend", 7, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_lines int, hi int")
    out = drop_shared_lines(df)
    assert out.columns == ["doc_id", "text", "hi", "n_lines", "n_dropped"]
    assert {(r.hi, r.text, r.n_dropped) for r in out.collect()} == {
        (1, "", 1), (2, "", 1), (3, "", 1), (4, f"{line}\nend", 0)}
    assert drop_shared_lines(df.limit(0)).count() == 0
