"""The work on a large group of texts that are almost, but mostly not quite, near duplicates. All texts are made up."""

import itertools

import numpy as np

from textloom.llm import near_duplicates
from textloom.llm.tables import Workspace


def test_close_texts_do_not_become_pairs(spark, monkeypatch):
    rng = np.random.default_rng(11)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(300):
        words = list(base)
        # Half of the texts share just over three quarters of their shingles with the base, half just under.
        for at in rng.choice(40, 3 + 2 * (i % 2), replace=False) * 5:
            words[at] = f"new{i}-{at}"
        texts[i] = words
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}

    rows = {}
    keep = Workspace.keep

    def counted(space, df, name, **options):
        kept = keep(space, df, name, **options)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(Workspace, "keep", counted)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_groups(docs)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group
    assert len(set(group.values())) > 20
    assert rows["first-pairs"] + rows["later-pairs"] < 3 * len(texts)
