"""All credentials in this file are made up for the tests."""

import re
import time

from marquee.llm import secrets
from tests.llm.rows import ODD_TEXTS, documents

HEX = "0123456789abcdef"


def base(text):
    text, out = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    letters = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", assign.split(")")[0]) + ")" + assign.split(")", 1)[1]
    out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(letters, text) if len(m[2]) >= 12]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [x for *_, x in sorted(out)]


TEXTS = [
    f'é token = "{HEX}" and passWord: abcdefghijkl',
    f"AKIA{'A1' * 7} AKIA{'A1' * 6}x api_key={HEX[:11]} APIKEY='{HEX[:12]}",
    "token=secret: 'abcdefghijkl' secret=token=abcdefghijkl",
    "paſſword=abcdefghijklmn toKen=abcdefghijklmn",
    *ODD_TEXTS,
]


def test_fixed_patterns_stay_among_all_findings(spark):
    for row in secrets.secret_report(documents(spark, TEXTS)).collect():
        expected, spans = base(TEXTS[row.doc_id]), row.spans.split(",") if row.spans else []
        assert [s for s in spans if not s.startswith("literal")] == expected
        assert row.n_assign == sum(s.startswith("assign") for s in expected)
        assert row.n_hex == sum(s.startswith("hex") for s in expected)


def literals(text):
    return [text[s:e] for s, e, _ in secrets.find_secrets(text)[1]]


def test_names_tell_which_literals_are_secret():
    assert literals('db_pwd = "Tr0ub4dor&3x!"') == ["Tr0ub4dor&3x!"]
    assert literals('color = "Tr0ub4dor&3x!"') == []
    assert literals('signingCredential: "Zk9#fQ2!bb"') == ["Zk9#fQ2!bb"]
    assert literals("pwd = os.environ") == []


def test_constants_carry_their_literal():
    text = 'DEFAULT = "Zk9#fQ2!bb"\nOTHER = DEFAULT\nclient.passphrase = OTHER\n'
    assert literals(text) == ["Zk9#fQ2!bb"]
    assert literals('DEFAULT = "Zk9#fQ2!bb"\nlabel = DEFAULT') == []


def test_types_between_name_and_literal():
    for kind in ("str", "str | None", "Optional[dict[str, str]]", "&'static str", "std::string", "Map<string, string>", '"Text"', "string?"):
        assert literals(f'password: {kind} = "hunter2Abcd99"') == ["hunter2Abcd99"], kind
        assert literals(f'color: {kind} = "hunter2Abcd99"\ndef f(password: {kind}): ...') == [], kind
    assert literals('note: passphrase = "hunter2Abcd99"') == ["hunter2Abcd99"]
    assert literals('DEFAULT: str = "hunter2Abcd99"\npassphrase: str = DEFAULT') == ["hunter2Abcd99"]


def test_subscripts_are_names():
    assert literals('os.environ["SECRET_KEY"] = "hunter2Abcd99"') == ["hunter2Abcd99"]
    assert literals("config['db'][ 'password' ]='hunter2Abcd99'") == ["hunter2Abcd99"]
    assert literals('config["password"]: str = "hunter2Abcd99"') == ["hunter2Abcd99"]
    assert literals('config["color"] = "hunter2Abcd99"') == []


def test_empty_table(spark):
    assert secrets.secret_report(documents(spark, [])).count() == 0


def test_long_runs_of_white_space_are_read_once():
    for text in (" " * 10**6, "\t" * 10**6, "name" + " " * 10**6 + ": x", "x =" + " \t" * 10**6 + "\n", "= " * 10**5):
        started = time.perf_counter()
        assert secrets.find_secrets(text) == ([], [])
        assert time.perf_counter() - started < 5
