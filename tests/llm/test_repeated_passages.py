"""Repeated passages: cutting, and sentences that don't depend on the batch."""

import numpy as np
import pyarrow as pa

from loam.llm.repeated_passages import Sentences, repeated_passages

SCHEMA = "doc_id long, text string, at string, row string"


def made_up(seed: int, words: int, stop: int = 9) -> str:
    rng = np.random.default_rng(seed)
    out = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words)]
    return " ".join(w + "." if stop and k % stop == stop - 1 else w for k, w in enumerate(out))


def test_sentences_do_not_depend_on_neighbours():
    texts = [made_up(k, 40 + k, stop) for k, stop in enumerate([0, 9, 0, 0, 5, 0])]
    together = Sentences(pa.array(texts))
    for k, text in enumerate(texts):
        alone = Sentences(pa.array([text]))
        own = together.bounds[together.first[k]:together.first[k + 1] + 1]
        assert (own - own[0]).tolist() == alone.bounds.tolist()


def test_later_copies_of_a_passage_are_cut(spark):
    shared = made_up(1, 63)
    rows = [(5, f"{made_up(2, 30)}\n{shared}\n{made_up(3, 30)}", "x", "y"),
            (2, f"{made_up(4, 30)}\n{shared}", "x", "y"), (9, made_up(5, 80), "x", "y"),
            (None, f"{shared}\n{made_up(6, 30)}", None, None),
            (7, None, "x", "y"), (8, "", "x", "y"), (9, made_up(5, 80), "x", "y")]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {5, None}
    assert found[5].first_ids == [2] and found[5].n_sentences == 7
    assert found[5].text == f"{made_up(2, 30)}\n{made_up(3, 30)}"
    assert found[5].removed == [shared + "\n"]
    assert found[None].text == made_up(6, 30)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
