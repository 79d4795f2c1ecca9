"""The corpus pipeline from documents to token ids, on texts made up for the test."""

import os
import random

import corpus_pipeline
from cohortrec.session import checkpoint_root


def test_every_stage_takes_effect_and_only_results_stay(spark, tmp_path):
    rng = random.Random(2)
    syllables = ["ba", "de", "fi", "go", "lu", "me", "no", "ri"]
    say = lambda n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    texts = [say(40) for _ in range(300)]
    toxic = [i for i in range(300) if i % 3 == 0]
    for i in toxic:  # made-up toxic word
        texts[i] += " grunkle grunkle"
    passage = say(12)
    texts[1], texts[2], texts[4] = texts[5], f"{say(20)} {passage} {say(20)}", None
    tables = {
        "documents": ([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                      "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(i, 1, int(i in toxic)) for i in range(300)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    shared = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(shared)) if os.path.exists(shared) else set()
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {2, 5} & set(found) and not set(toxic) & set(found)
    assert len(found) > 100 and all(r.n_tokens > 1 for i, r in found.items() if i != 4)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before}
    assert left - {name for name in left if name.count("-") > 1} == {"token-ids"}  # Spark's own checkpoints have long names
