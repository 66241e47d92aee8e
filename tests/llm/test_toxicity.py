"""The recurrent network's derivatives, and its accuracy on documents it has not seen.

Texts are random syllables; the marked ones hold an invented stem with varying ends.
"""

import random
import zlib

import numpy as np

from barlytics.llm import recurrent, toxicity


def corpus(n=700):
    rng = random.Random(2)
    syllables = ["ka", "lo", "mi", "ne", "ru", "so", "ti", "va"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        text = [word() for _ in range(rng.choice([6, 40, 300]))]
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = "zug" + word()
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_derivatives():
    w = recurrent.windows([b"alpha beta gamma delta eps " * 9, b"one two three", b"", b"one beta"])
    p = {k: v.astype(np.float64) for k, v in recurrent.initial().items()}
    rows = np.arange(len(w.at))
    target, importance = rows % 2, np.ones(len(rows))
    _, g = recurrent.gradients(p, w, rows, target, importance)
    for name, values in p.items():
        i = np.abs(g[name]).argmax()
        flat, old = values.reshape(-1), values.reshape(-1)[i]
        losses = []
        for shift in (1e-4, -1e-4):
            flat[i] = old + shift
            losses.append(recurrent.gradients(p, w, rows, target, importance)[0])
        flat[i] = old
        assert abs((losses[0] - losses[1]) / 2e-4 - g[name].reshape(-1)[i]) < 1e-4


def test_windows_cover_every_word():
    for n in (1, 31, 32, 33, 60, 61, 500):
        w = recurrent.windows([b"", b" ".join(b"w%d" % i for i in range(n)), b"..."])
        assert set(w.at[w.at >= 0].tolist()) == set(range(n))
        assert set(w.text.tolist()) == {1}


def test_phrase_is_whole_in_a_window_at_every_offset():
    phrase = [b"p%d" % i for i in range(17)]
    for offset in range(120):
        text = b" ".join([b"x"] * offset + phrase + [b"x"] * (120 - offset))
        # 17 different words and the filler: no window with fewer holds the whole phrase.
        assert max(len(set(row[row >= 0])) for row in recurrent.windows([text]).at) == 18


def test_held_out_accuracy(spark, documents, tmp_path):
    rows = corpus()
    docs = documents([r[:2] for r in rows] + [(5000, None), (5001, ""), (5002, "?!"), (None, "ka lo"), (3, rows[3][1])])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, t) for i, _, t in rows] + [(5001, 1, None), (5002, 0, 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 5
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _, _ in rows)
    assert [by_id[i].score for i in (5000, 5001, 5002)] == [0, 0, 0]
    assert all(r.predicted == (r.score >= 0.5) for r in got)
    unseen = [(by_id[i].predicted, t) for i, _, t in rows if by_id[i].held_out]
    assert np.mean([a == b for a, b in unseen]) >= 0.9


def test_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(documents([(1, "a"), (2, None)]), labels).count() == 2
    assert toxicity.without_toxic(documents([]), labels).count() == 0
