"""Tests that licence detection ignores formatting but rejects modified wording."""

import hashlib
import textwrap
from importlib import resources
from pathlib import Path

import pyspark
import pytest

from rollbook.llm import licenses, queries
from rollbook.llm.licenses import read_catalogue, scan_licenses
from tests.llm.support import collect_by_id, make_documents_df, read_rows

LICENSE_TEXTS_DIR = resources.files("rollbook.llm") / "license_texts"
MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text("utf-8")
    for name in ("MIT", "BSD-3-Clause")
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, catalogue=None):
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts), catalogue))
    return [rows[n] for n in range(len(texts))]


def test_matching_ignores_formatting_case_copyright_and_spelling_variants(spark):
    # The copyright holders are fictional.
    body = MIT.partition("\n")[2]
    variants = [
        f"The MIT License (MIT)\r\n\r\nCopyright © 2019-2024 Zoë Example\r\n{body}",
        f"(c) 2001 Example Ltd. All rights reserved.\n{body.upper()}",
        textwrap.indent(textwrap.fill(body, 12, break_long_words=False), " * "),
        body.replace("sublicense", "sub-\nlicence")
        .replace('"', "“")
        .replace(" and ", " & "),
    ]
    bulleted = BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "iii. ")
    rows = run_license_scan(
        spark, [*variants, bulleted.replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER ")]
    )
    assert [row.text_license for row in rows] == ["MIT"] * 4 + ["BSD-3-Clause"]


def test_modified_wording_does_not_match(spark):
    altered = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT}\nNot for evil.",
        MIT[:600],
    ]
    rows = run_license_scan(
        spark, [*altered, "Not released under the MIT License.", "", None, "?!"]
    )
    assert [(row.text_license, row.licenses) for row in rows] == [(None, [])] * 7
    assert {row.digest for row in rows[4:]} == {hashlib.sha256().hexdigest()}


def test_detects_notices_in_lines_and_paragraphs(spark):
    text = "Words.\n// SPDX-License-Identifier: ISC\n\n"
    text += "Licenced under the Apache\nLicence, version 2.0\n"
    [row] = run_license_scan(
        spark, [f"{text}\nCopyright 2020 Example. All rights reserved."]
    )
    assert row.licenses == ["Apache-2.0", "ISC", "LicenseRef-All-Rights-Reserved"]
    assert row.text_license is None


def test_supports_custom_catalogue_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    for name, text in {
        "B-1.0": "Do as\nyou like.",
        "A-1.0": "do as you like",
        "None": "-",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")
    rows = run_license_scan(
        spark, ["DO AS YOU LIKE!", MIT, ""], read_catalogue(spark, str(tmp_path))
    )
    assert [row.text_license for row in rows] == ["A-1.0", None, None]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_long_license_digests_match_system_texts(spark):
    spdx_ids = {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
    }
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {
        "Artistic": "Artistic-1.0-Perl",
        "GFDL-1.2": "GFDL-1.2",
        "GFDL-1.3": "GFDL-1.3",
    }
    texts = [(SYSTEM_LICENSES / file).read_text(encoding="utf-8") for file in spdx_ids]
    rows = run_license_scan(spark, [*texts, texts[0].partition("APPENDIX: ")[0]])
    assert [row.text_license for row in rows] == [*spdx_ids.values(), "Apache-2.0"]


def test_distinguishes_all_bundled_licenses(spark):
    files = sorted(LICENSE_TEXTS_DIR.iterdir(), key=str)
    rows = run_license_scan(spark, [file.read_text("utf-8") for file in files])
    assert [f"{row.text_license}.txt" for row in rows] == [file.name for file in files]


def test_detects_standard_source_file_headers(spark):
    # The two C files and their copyright holder are fictional.
    lgpl_source = """/* Copyright (C) 2004 Example
     *
     * This library is free software; you can redistribute it and/or
     * modify it under the terms of the GNU Lesser General Public
     * License as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     */
    int main() {}"""
    spdx_source = "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}"
    rows = run_license_scan(
        spark, [Path(pyspark.__file__).read_text("utf-8"), lgpl_source, spdx_source]
    )
    expected = [["Apache-2.0"], ["LGPL-2.1-or-later"], ["GPL-2.0-only"]]
    assert [row.licenses for row in rows] == expected


def test_job_detects_notices_in_sample_corpus(spark, sample):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    rows = collect_by_id(queries.document_licenses(spark, sample))
    for doc_id, text in read_rows(sample, "documents"):
        lines = {" ".join(line.lower().split()) for line in text.split("\n")}
        expected = sorted(
            name for notice, name in notices.items() if notice.lower() in lines
        )
        assert rows[doc_id].licenses == (",".join(expected) or None)
    assert sum(row.n_licenses for row in rows.values()) > 0
