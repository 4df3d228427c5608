"""Places of license phrases against a plain search, on texts made up from their words."""

import random
import re

from motiflane.llm import license_scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def test_places_equal_brute_force(spark):
    rng = random.Random(9)
    parts = [*PHRASES, "GNU", "general public", "Apache", "license", "MIT\tLicense", "cc", "by", "ccé by", "commit license", "x1", "licenses"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", ", ", "\n", "-", "é"]) for _ in range(rng.randrange(25))) for _ in range(150)]
    texts += [texts[0], None, "", "mit license " * 5000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in license_scan.label_documents(spark.createDataFrame(rows, "doc_id long, text string, label string, start int")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        r = found[i]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
