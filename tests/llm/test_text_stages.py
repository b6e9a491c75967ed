"""Quality rules, secret scan and licence scan against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from tablefit.llm import licence_scan, quality_rules, secret_scan
from tablefit.llm.licence_texts import MENTIONS, NAMES, NOTICES, SENTENCES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(odd_docs):
    rows = quality_rules.judge(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert counts(r["text"]) == (r["n_words"], r["word_chars"], r["n_symbols"],
                                     r["n_dup_lines"], r["n_repeat_words"])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_keeping_leaves_rows_unchanged(odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {0, 1, 2, 12} <= {r["doc_id"] for r in kept.collect()}
    assert quality_rules.keep_good(no_docs).count() == 0


def test_rules_reject_symbols_and_shouting(spark):
    junk = " ".join(f"w{i}***" for i in range(80)), " ".join(f"W{i}!!" for i in range(80))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(junk)], "doc_id long, text string")
    assert quality_rules.keep_good(docs).count() == 0


def test_languages_without_listed_stop_words_are_kept(spark):
    # made-up words
    russian = " ".join(f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(150))
    latin = " ".join(f"kata{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150))
    docs = spark.createDataFrame([(1, russian, None), (2, russian, "ru"), (3, latin, "id"), (4, latin, "en-GB"),
                                  (5, latin, None), (6, latin, "und")], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == {1, 2, 3}
    assert {r["doc_id"] for r in quality_rules.keep_good(docs.drop("lang")).collect()} == {1, 2}


# made-up keys
ASSIGNED = 'api_token = "abcd1234efgh5678"'


def test_secret_spans():
    find = lambda text: [(kind, text[a:b]) for kind, a, b, _ in secret_scan.secrets_in(text)]
    assert find("é " + ASSIGNED) == [("assign", 'token = "abcd1234efgh5678')]
    assert find("token=short") == find("") == find(None or "") == []
    assert find("AKIAABCDEFGHIJKLMN") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert find("deadbeefdeadbee") == [] and find("deadbeefdeadbeef") == [("hex", "deadbeefdeadbeef")]
    assert find("token=secret: abcdefghijklmnop") == []  # the first match takes the second name


def test_literals_reach_sensitive_names():
    text = 'k = "Zk93jfL02mQp"\nother = k\ndb_pwd = other\ncolour = "Zk93jfL02mQq"'
    assert [(kind, text[a:b]) for kind, a, b, _ in secret_scan.secrets_in(text)] == \
        [("literal", "Zk93jfL02mQp")]
    assert secret_scan.secrets_in('password = "changeme"\nNote: see the key points') == []


def test_joined_strings_are_one_literal():
    text = 'db_pwd = "Ab3xQ7" + "9Kq2zL"'  # a made-up password
    assert [(kind, text[a:b]) for kind, a, b, _ in secret_scan.secrets_in(text)] == \
        [("literal", "Ab3xQ7"), ("literal", "9Kq2zL")]
    assert secret_scan.redacted(text) == 'db_pwd = "[REDACTED]" + "[REDACTED]"'


def test_constants_are_followed_through_all_syntax():
    # made-up credentials
    found = lambda text: [text[a:b] for _, a, b, _ in secret_scan.secrets_in(text)]
    one, two = "Ab3xQ7", "9Kq2zL"
    for text in (f'a = "{one}"\nb = "{two}"\ndb_pwd = a + b', f'a = "{one}"\ndb_pwd = a + "{two}"',
                 f'db_pwd = a + b\na = "{one}"\nb = "{two}"', f'x = a + b\na = "{one}"\nb = "{two}"\ndb_pwd = x',
                 f'db_pwd = ("{one}" +\n    "{two}")'):
        assert found(text) == [one, two], text
    both = one + two
    for text in (f'db_pwd: str = "{both}"', f'db_pwd: str | None = "{both}"', f'db_pwd: Optional[str] = "{both}"',
                 f"db_pwd = b'{both}'", f'db_pwd = f"{both}"', f'a = db_pwd = "{both}"', f'conf["db_pwd"] = "{both}"',
                 f"<db_pwd>{both}</db_pwd>", f"postgres://app:{both}@db.example/x", f'{{"dbPwd": "{both}"}}',
                 f"export DB_PWD={both}", f"db_pwd: {both}\n"):
        assert found(text) == [both], text
    key = "\nMIIBVgIBADANBg\nkqhkiG9w0=\n"
    assert found(f"-----BEGIN RSA PRIVATE KEY-----{key}-----END RSA PRIVATE KEY-----") == [key]
    for text in ("auth = get_auth_value(x)", "auth = os.environ", "pwd = pwd", "pwd = a\na = pwd", "pwd = a + b",
                 f"<title>{both}</title>", "see https://a.example:8080/x@y", "db_pwd ="):
        assert found(text) == [], text


def test_secret_scan_takes_time_with_the_length():
    for piece in ("a:", "a = ", "a[", 'a["', "<a>", "://a:", "-----BEGIN PRIVATE KEY-----", "a = b\n", "a=b+b\nb=a+a\n",
                  "'a' + ", "a|", "BEGIN A "):
        secret_scan.secrets_in(piece * 30_000)


def test_scan_and_redaction(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, ASSIGNED, 30, "x"), (2, None, None, "x"), (3, "plain text", 10, "x")],
                                 "doc_id long, text string, n_chars int, _found string")
    rows = {r["doc_id"]: r for r in secret_scan.scan(docs).collect()}
    assert rows[1]["spans"] == "assign:4:29" and rows[1]["n_assign"] == 1
    assert rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest() and rows[2]["spans"] == ""
    clean = {r["doc_id"]: r for r in secret_scan.redact(docs).collect()}
    assert clean[1]["text"] == 'api_token = "[REDACTED]"' and clean[1]["n_chars"] == 24
    assert clean[2]["text"] is None and clean[3]["text"] == "plain text"
    assert not secret_scan.secrets_in(clean[1]["text"])
    assert secret_scan.scan(no_docs).count() == 0
    assert secret_scan.scan(odd_docs).count() == odd_docs.count()


def test_licences(odd_docs, no_docs):
    text = "a b Released under the MIT License. Then\nLicensed under CC BY-NC 4.0.\nend"
    assert [name for name, _, _ in licence_scan.licences_in(text)] == ["MIT", "CC-BY-NC-4.0"]
    wrapped = """ * This Source Code Form is subject to the terms of the Mozilla Public
     * License, v. 2.0. If a copy of the MPL was not distributed with this file,
     * You can obtain one at https://example.org"""
    assert "MPL-2.0" in [name for name, _, _ in licence_scan.licences_in(wrapped)]
    assert licence_scan.licences_in("A licence to fish is needed.") == licence_scan.licences_in(None) == []
    assert {len(r["licences"]) for r in licence_scan.scan(odd_docs).collect()} == {0}
    assert licence_scan.scan(no_docs).count() == 0


def test_every_known_sentence_is_recognised_alone():
    for licence, names in NAMES.items():
        for name in names:
            for mention in MENTIONS:
                sentence = mention.format(name=name)
                assert [n for n, _, _ in licence_scan.licences_in(f"{sentence}.")] == [licence], sentence
    for licence, notice in (NOTICES | SENTENCES).items():
        assert [n for n, _, _ in licence_scan.licences_in(notice)] == [licence]


def test_licences_in_everyday_forms():
    found = lambda text: [n for n, _, _ in licence_scan.licences_in(text)]
    for text, licence in {
        "# MIT License\n\nSome words": "MIT", "License: MIT": "MIT", '  "license": "Apache-2.0",': "Apache-2.0",
        "Licensed under the MIT license (see LICENSE).": "MIT", "Available under the MIT license.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "It is licensed under the [MIT License](LICENSE).": "MIT",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "made available under the terms of the Eclipse Public License v1.0\nwhich accompanies this": "EPL-1.0",
        "The text is available under CC BY 3.0, the code isn't.": "CC-BY-3.0",
        "Licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
        "Lesser General Public\n * License as published by the Free Software Foundation, either\n * version 2.1 of the "
        "License, or (at your option) any later version.": "LGPL-2.1-or-later",
    }.items():
        assert found(text) == [licence], text
    for text in ("She studied at MIT, then left.", "They spoke about the MIT License at length.", "MIT", "a license. MIT, a school",
                 "Your driving license: valid", "available under the table"):
        assert found(text) == [], text


def test_three_clause_notice_may_name_its_holder():
    two = " ".join(NOTICES["BSD-2-Clause"].split())
    found = lambda last: [n for n, _, _ in licence_scan.licences_in(f"{two}\n  3. {last}")]
    end = "to endorse or promote products\n derived from this software without specific prior written permission."
    assert found(f"Neither the name of Google Inc. nor the names of its\n contributors may be used {end}") == \
        found(f"The name of the author may not be used {end}") == ["BSD-3-Clause"]
    assert found("Neither the name of Google Inc. is known.") == ["BSD-2-Clause"]


def test_spdx_marks():
    found = lambda text: [(n, text[a:b]) for n, a, b in licence_scan.licences_in(text)]
    assert found("// SPDX-License-Identifier: MIT\nint x;") == [("MIT", "SPDX-License-Identifier: MIT")]
    assert [n for n, _ in found("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR apache-2.0 */")] \
        == ["GPL-2.0-only", "Apache-2.0"]
    assert [n for n, _ in found("Released under CC0 1.0.\nSPDX-License-Identifier: Zlib\nLicensed under GPLv3.")] \
        == ["CC0-1.0", "Zlib", "GPL-3.0"]
    assert found("SPDX-License-Identifier: NONE") == found("SPDX-License-Identifier: <id>") == []


def test_limits_are_gone():
    # made-up credentials and licence holders
    for text in ("db_pwd" + " " * 25 + '= "Ab3xQ79Kq2zL"', "n" * 300 + '_pwd = "Ab3xQ79Kq2zL"'):
        spans = secret_scan.secrets_in(text)
        assert [text[start:end] for _, start, end, _ in spans] == ["Ab3xQ79Kq2zL"]
    secret_scan.secrets_in("a-b." * 200_000 + "x = 1")
    holder = " ".join(f"Partner{i}" for i in range(60))
    notice = NOTICES["BSD-2-Clause"] + f"\nNeither the name of {holder} nor the names of its " \
        "contributors may be used to endorse or promote products derived from this software without specific " \
        "prior written permission."
    assert {name for name, _, _ in licence_scan.licences_in(notice)} == {"BSD-3-Clause"}


def test_licence_scan_takes_time_with_the_length():
    for piece in ("mit license, ", "the name of ", "free software; ", ", ( - ", "licensed under the ", "  \n *\n"):
        licence_scan.licences_in(piece * 20_000)
