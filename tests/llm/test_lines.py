import random

from jobprep.llm import lines

TABLE = "doc_id long, text string"


def cut(spark, texts, words):
    table = spark.createDataFrame(list(enumerate(texts)), TABLE)
    rows = lines.without_repeated_lines(table, min_words=words, edges=True).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def brute_force(texts, words):
    """Numbers of the lines in a run that stands earlier and is long enough, or opens or closes both texts."""
    split = [t.split("\n") for t in texts]
    runs = []  # in order of place
    for d, own in enumerate(split):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                long = sum(len(x.split()) for x in own[i:j]) >= words
                if long or i == 0 or j == len(own):
                    runs.append((tuple(own[i:j]), d, i, j))
    first, gone = {}, [set() for _ in texts]
    for run, d, i, j in runs:
        if first.setdefault(run, (d, i)) < (d, i):
            gone[d].update(range(i, j))
    return ["\n".join(x for i, x in enumerate(own) if i not in gone[d]) for d, own in enumerate(split)]


def test_runs_match_brute_force(spark):
    # Few different made-up lines of one to seven words, so that runs of all lengths repeat, overlaps included.
    draw = random.Random(8)
    known = [" ".join(draw.choices("abcdefgh", k=k)) for k in (1, 1, 2, 2, 3, 4, 7)]
    texts = []
    for i in range(150):
        own = [draw.choice(known) if draw.random() < 0.6 else f"new {i} {j}" for j in range(draw.randint(1, 12))]
        texts.append("\n".join(own))
    for words in (2, 5, 9):
        assert cut(spark, texts, words) == brute_force(texts, words)


def test_short_lines_stay_inside_texts_and_go_at_their_ends(spark):
    texts = [f"Daily news\nfirst part {i}\n}}\nYes.\nlast part {i}\nAll rights reserved." for i in range(3)]
    texts += ["other\nDaily news\nmore", "x begins with\none whole line here\nand more\nends a", "y begins with\none whole line here\nand more\nends b"]
    assert cut(spark, texts, 5) == [
        texts[0], "first part 1\n}\nYes.\nlast part 1", "first part 2\n}\nYes.\nlast part 2",
        texts[3], texts[4], "y begins with\nends b",
    ]
