import random
import time

from tripmart.llm import secrets


def findings(seed, n):
    """Made-up texts: keys after a credential's name, and harmless numbers, names and checksums elsewhere."""
    rnd = random.Random(seed)
    hexes = lambda k: "".join(rnd.choice("0123456789abcdef") for _ in range(k))
    made = []
    for i in range(n):
        secret = i % 2
        if secret:
            text = f"config {rnd.choice(['token', 'secret', 'password'])} = \"{hexes(40)}\" end"
        else:
            text = rnd.choice([f"order {rnd.randrange(10**15, 10**16)} sent", f"file report_number_{i}_of_the_year saved", f"checksum of file {hexes(40)} verified"])
        made.append((i, text, "src", secret))
    return made


def test_held_out_accuracy(make_docs):
    train, test = (secrets.find_candidates(make_docs(findings(s, n))).join(make_docs(findings(s, n)).selectExpr("doc_id AS id", "size AS label"), "id") for s, n in ((1, 600), (2, 300)))
    judged = secrets.SecretFilter.train(train).judge(test).collect()
    assert len(judged) == 300
    assert sum(r.is_secret == bool(r.label) for r in judged) >= 0.95 * len(judged)


def test_odd_rows_and_no_labels(odd_docs, make_docs, no_docs):
    assert secrets.find_candidates(odd_docs).count() == 0
    found = secrets.find_candidates(make_docs([(None, "x 1234567890123456 y 1234567890123456")]))
    assert [(r.start, r.is_secret) for r in secrets.SecretFilter.train(found.selectExpr("*", "1 AS label")).judge(found).collect()] == [(2, True), (21, True)]
    assert secrets.SecretFilter.train(secrets.find_candidates(no_docs).selectExpr("*", "1 AS label")).model is None


def test_values_of_credentials_are_found_whatever_their_form():
    # Made-up credentials.
    texts = {
        "api_key=0123456789abcdef0123": "0123456789abcdef0123",
        '{"token": "0123456789abcdef0123"}': "0123456789abcdef0123",
        "password: Tr0ub4dor&3, then": "Tr0ub4dor&3",
        "DB_PASSWORD='correct horse'": "correct horse",
        "session=0123456789abcdef0123": "0123456789abcdef0123",
        "x QUJDREVGR0hJSktMTU5PUA==": "QUJDREVGR0hJSktMTU5PUA==",
        "open postgres://app:s3cr3t!@db.local/x": "s3cr3t!",
        "SECRET=redis://:s3cr3t!@db.local": "s3cr3t!",
        "password=hunter user=bob": "hunter",
        "password: hunter user: bob": "hunter",
        "password: hunter": "hunter",
    }
    assert {t: [t[a:b] for a, b in secrets.spans(t)] for t in texts} == {t: [v] for t, v in texts.items()}


def test_sentences_about_passwords_hold_no_candidates():
    for text in ("Forgot your password: click here. The secret: be kind.", "The secret: patience, they said", "password:", "see https://a.example/x:y"):
        assert list(secrets.spans(text)) == [], text


def test_long_words_take_linear_time():
    began = time.perf_counter()
    for text in ("a" * 300_000, "a.b-" * 75_000, "password:" * 30_000, "a://b:" * 50_000, "word " * 60_000):
        list(secrets.spans(text))
    assert time.perf_counter() - began < 10


def test_labels_follow_the_evidence(make_docs):
    # Made-up credentials and numbers.
    texts = [
        ("api_key=0123456789abcdef0123", 1), ('"token": "0123456789abcdef0123"', 1), ("password: Tr0ub4dor&3", 1),
        ("mysql://root:Tr0ub4dor&3@db/x", 1), ("mysql://root:${DB_PASS}@db/x", 0), ("mysql://user:password@db/x", None),
        ("card 4465758382889437 paid", 0), ("password = os.environ['P']", 0), ("seen 0123456789abcdef0123 there", None),
        ("password: required", None), ('password = "Enter it here"', None), ("password = none", 0),
    ]
    got = secrets.find_candidates(make_docs([(i, t) for i, (t, _) in enumerate(texts)])).select("id", secrets.evidence().alias("label")).collect()
    assert sorted(((r.id, r.label) for r in got), key=lambda r: r[0]) == [(i, x) for i, (_, x) in enumerate(texts)]


def test_evidence_alone_trains_a_filter_that_holds_on_other_texts(make_docs):
    """Labels come from the surroundings; held-out texts hold prose about passwords and secrets without a telling name."""
    rnd = random.Random(5)
    hexes = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(40))

    def made(n, held_out):
        """Made-up texts and whether each holds a secret."""
        for i in range(n):
            named = rnd.choice(["token", "secret", "password"])
            yield (i, *rnd.choice([
                (f'config {named} = "{hexes()}" end', 1),
                (f"open postgres://app:{hexes()}@db.local/main now", 1),
                (f"order {rnd.randrange(10**15, 10**16)} sent", 0),
                (f"the checksum {hexes()} verified", 0),
                (f"Forgot your {named}: click here to get a new one.", 0),
                *([(f"config {named} is {hexes()} end", 1)] if held_out else []),
            ]))

    train, test = list(made(600, False)), list(made(300, True))
    found = secrets.find_candidates(make_docs([(i, t) for i, t, _ in train]))
    assert not {r.id for r in found.collect()} & {i for i, t, _ in train if t.startswith("Forgot")}
    judged = secrets.SecretFilter.train(found.withColumn("label", secrets.evidence())).judge(secrets.find_candidates(make_docs([(i, t) for i, t, _ in test])))
    caught = {r.id for r in judged.where("is_secret").collect()}
    assert sum((i in caught) == bool(secret) for i, _, secret in test) >= 0.95 * len(test)
