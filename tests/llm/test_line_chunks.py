"""Repeated line passages go, whatever stands around them."""

from __future__ import annotations

import random

from scrubline.llm.line_chunks import LONG_LINE, PASSAGE_WORDS, without_repeated_chunks


def clean(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _at string").repartition(3)
    return {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_repeated_chunks(df).collect()}


def test_shifted_passages_are_removed_but_for_the_first(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(5))
    passage = [line() for _ in range(40)]
    rows = [(i, "\n".join([line() for _ in range(rng.randrange(1, 6))] + passage + [line() for _ in range(3)])) for i in range(20)]
    got = clean(spark, rows)
    assert got[0] == (rows[0][1], 0)
    for i, text in rows[1:]:
        left = got[i][0].split("\n")
        assert [x for x in text.split("\n") if x in set(left)] == left
        assert len(left) + got[i][1] == text.count("\n") + 1
        assert set(text.split("\n")) - set(passage) <= set(left)
        assert not set(passage) & set(left)


def test_every_passage_of_fifty_words_goes_whole(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, own = [], {}
    for k, sizes in enumerate([[10] * 5, [49, 1], [1, 49], [3, 0, 20, 0, 25, 2], [1] * 50, [12] * 7, [30, 30, 1]] * 4):
        passage = [line(n) for n in sizes]
        for i in (2 * k, 2 * k + 1):
            before, after = [line(4) for _ in range(rng.randrange(4))], [line(4) for _ in range(rng.randrange(1, 4))]
            rows.append((i, "\n".join(before + passage + after)))
            own[i] = "\n".join(before + after)
    got = clean(spark, rows)
    assert {i: got[i][0] for i, _ in rows} == {i: own[i] if i % 2 else text for i, text in rows}


def test_odd_rows(spark):
    long = "y" * LONG_LINE
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, f"a\n{long}\nb"), (5, f"{long}\n"), (6, long), (7, "short"), (8, "short"), (9, "z " * 100_000)]
    got = clean(spark, rows)
    assert got[1] == (None, 0) and got[2] == ("", 0) and got[4] == (f"a\n{long}\nb", 0)
    assert got[5] == ("", 1) and got[6] == ("", 1)
    assert got[7] == got[8] == ("short", 0) and got[9] == ("z " * 100_000, 0)
    assert clean(spark, rows[:1]) == {1: (None, 0)}
    df = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_chunks(df).collect() == []


def test_groups_that_only_share_a_digest_stay(spark):
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(10))
    rows = [(i, "\n".join(line() for _ in range(12))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    # One byte tells 256 groups apart, so nearly all of these share theirs with others.
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_repeated_chunks(df, digest_bytes=1).collect()}
    assert got == {i: (text, 0) for i, text in rows}


def lines_by_hand(rows):
    """Lines that stand in a run of at least 50 words which also stands earlier, from all runs."""
    seen, gone = {}, {}
    for i, text in sorted(rows):
        lines, gone[i] = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(lines[a : b + 1])
                if len(" ".join(run).split()) >= PASSAGE_WORDS and seen.setdefault(run, (i, a)) != (i, a):
                    gone[i] |= set(range(a, b + 1))
    return gone


def test_same_lines_go_as_in_a_comparison_of_all_runs(spark):
    rng = random.Random(5)
    # Two of these lines make 50 words, so there are no repeated chunks shorter than a passage.
    pool = [" ".join(f"w{rng.randrange(10**4, 10**5)}" for _ in range(25)) for _ in range(40)]
    rows = []
    for i in range(60):
        at = rng.randrange(36)
        rows.append((i, "\n".join([f"only {i} a", *pool[at : at + rng.randrange(1, 6)], f"only {i} b", *pool[i % 30 :][:2]])))
    gone = lines_by_hand(rows)
    assert sum(map(len, gone.values())) > 100
    want = {i: "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i]) for i, text in rows}
    assert {i: text for i, (text, _) in clean(spark, rows).items()} == want
