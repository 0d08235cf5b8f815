"""Licences stated in files and inherited from folders."""

from ecotable.llm.licenses import file_licenses, license_templates

APACHE = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0

def run(): pass
"""


def test_stated_and_inherited(spark):
    files = {
        "LICENSE": "Released under the MIT License.",
        "a.py": "x = 1",
        "lib/a.py": APACHE,
        "lib/b.py": "y = 2",
        "lib/gpl/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "lib/gpl/deep/er/c.py": None,
        "lib/gplx/c.py": "",
        "lib/d.txt": "Many words before.\nAll rights reserved.",
        "lib/e.txt": "She has a driving license and no copyright at all, said the man at the gate of the old mill.",
        "lib/f.txt": "words " * 20_000 + "\nLicensed under CC BY-NC 4.0.",
    }
    df = spark.createDataFrame([(p, t, "x") for p, t in files.items()], "path string, text string, license string")
    got = {r["path"]: (r["license"], r["found"]) for r in file_licenses(df).collect()}
    assert got == {
        "LICENSE": ("MIT", "stated"), "a.py": ("MIT", "inherited"), "lib/a.py": ("Apache-2.0", "stated"), "lib/b.py": ("MIT", "inherited"),
        "lib/gpl/COPYING": ("GPL-3.0", "stated"), "lib/gpl/deep/er/c.py": ("GPL-3.0", "inherited"), "lib/gplx/c.py": ("MIT", "inherited"),
        "lib/d.txt": ("proprietary", "stated"), "lib/e.txt": ("MIT", "inherited"), "lib/f.txt": ("CC-BY-NC-4.0", "stated"),
    }


def test_every_template_matches_its_licence(spark):
    rows = [(f"{name}/{i}.txt", f"Some text.\n{text}\nMore text.") for name, own in license_templates().items() for i, text in enumerate(own) if "SPDX" not in text]
    for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect():
        assert r["license"] == r["path"].split("/")[0], r


def test_no_files_and_no_paths(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
    assert file_licenses(spark.createDataFrame([(None, "MIT"), (None, None)], "path string, text string")).count() == 2
