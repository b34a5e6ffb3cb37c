import re

from eventlens.llm.secrets import find_secrets, mask_secrets, secrets_in

# All credentials below are made up for the tests.
KEY = "Zk3v9Qw7Lm2Xc8Rt"


def spans(text):
    return [(s["kind"], text[s["value_start"]:s["end"]]) for s in secrets_in(text)]


def test_literal_reaches_a_sensitive_name_through_constants():
    text = f'seed = "{KEY}"\nother = "Qm4Rt8Zx1Lp9Vb3N"\nstep = seed\nclient.credentials = step + "tail"\n'
    assert spans(text) == [("literal", KEY)]


def test_assignment_forms():
    for line in (f'"db_pwd": "{KEY}"', f"db_pwd: {KEY}", f"db_pwd := '{KEY}'", f'db_pwd: str = "{KEY}"', f"pwd => {KEY}",
                 f'$secret_key = "{KEY}"', f'config["token"] = "{KEY}"', f'os.environ["API_TOKEN"] = "{KEY}"',
                 f"$conf['db']['pwd'] = '{KEY}'", f"--secret-key={KEY}", f'--secret-key="{KEY}"',
                 f"--env=DB_PWD={KEY}", f'$env:DB_PWD = "{KEY}"', f'$k = "{KEY}"; $db_pwd = $k;'):
        assert spans(line) == [("literal", KEY)], line


def test_harmless_assignments_and_cycles():
    text = f'color = "{KEY}"\npwd = "your-password-here"\ncredentials: forgotten\na = pwd\npwd = a\nauth == {KEY}'
    assert spans(text) == []


def test_fixed_shapes_against_plain_search():
    text = ("PassWord = 'abcdefgh' token=secret:abcdefgh12 api_key: short AKIA" + "A1" * 6 + " AKIA1 "
            + "0f" * 16 + " " + "0f" * 15 + " ſecret=abcdefghij")
    expected = [("assign", m.start(), m.end()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
        if len(m[2]) >= 8]
    expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    assert [(s["kind"], s["start"], s["end"]) for s in secrets_in(text) if s["kind"] != "literal"] == sorted(
        expected, key=lambda s: s[1])


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "x", 0), (1, "", "x", 0), (None, f"é token={KEY} end", "x", 5), (None, f"é token={KEY} end", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, n_chars long")
    found = find_secrets(docs).collect()
    assert sorted(len(r.secrets) for r in found) == [0, 0, 1, 1]
    masked = [(r.text, r.n_chars) for r in mask_secrets(docs).collect()]
    assert sorted(masked, key=str) == sorted([(None, 0), ("", 0)] + [("é token=[secret] end", 20)] * 2, key=str)
    assert find_secrets(docs.limit(0)).count() == 0


def test_long_text_is_searched_whole():
    text = "word " * 200_000 + f"secret={KEY}"
    assert [s["end"] for s in secrets_in(text)] == [len(text)]


def test_masking_keeps_other_columns(spark):
    # A password made up for the test.
    rows = spark.createDataFrame([(1, 'password = "hunter2hunter2"', 5), (2, None, 6)], "doc_id long, text string, _masked long")
    found = {r.doc_id: r for r in mask_secrets(rows).collect()}
    assert mask_secrets(rows).columns == rows.columns and "hunter2" not in found[1].text
    assert (found[1]._masked, found[2].text, found[2]._masked) == (5, None, 6)
    counted = mask_secrets(rows.selectExpr("*", "length(text) n_chars")).filter("doc_id = 1").first()
    assert counted.n_chars == len(counted.text)
