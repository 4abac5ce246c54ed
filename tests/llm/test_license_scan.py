from apptrail.llm.license_scan import scan_licenses

#: Made-up texts around licence phrases.
TEXTS = ["Released UNDER the (MIT) License; under the MIT license.", None, "", "cc-by-nc 4.0, apache license version 2",
         "under the mitt license", "Permission is hereby granted, free of charge, to any human obtaining a copy", "É cc by, nc"]


def test_phrases_and_templates(spark):
    rows = [(i, text, 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, words int")
    result = scan_licenses(docs).collect()
    assert len(result) == len(TEXTS) + 1
    got = {row.doc_id: tuple(row)[1:7] for row in result}
    assert got == {
        0: (9, 2, 1, 5, "mit", "mit"), 1: (0, 0, None, None, "", ""), 2: (0, 0, None, None, "", ""),
        3: (9, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 4: (4, 0, None, None, "", ""),
        5: (13, 0, None, None, "", "mit"), 6: (4, 1, 1, 1, "cc-by-nc", "cc-by-nc")}
    assert all(0 <= row.score <= 1 for row in result)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_relatives_of_a_licence_are_not_taken_for_it(spark):
    texts = {"GNU Affero General Public License": "", "GNU Lesser General Public License": "lgpl",
             "GNU Library General Public License": "lgpl", "the Lesser General Public License": "lgpl",
             "Licensed under the Apache License, Version 1.1 (the License)": "",
             "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
             "Licensed under this Apache License, Version 2.0 (a License)": "apache-2"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.labels for row in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_variants_and_changed_texts(spark):
    grant = "Permission is hereby granted, free of charge, to any{} person obtaining{} copy"
    texts = {"Creative Commons Attribution 4.0": "cc-by", "Creative Commons Attribution-ShareAlike": "cc-by-sa",
             "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "creative commons attribution-noderivatives": "cc-by-nd",
             "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
             "Creative Commons Attribution, then Creative Commons Attribution-NoDerivatives": "cc-by,cc-by-nd",
             grant.format(" other", " a"): "mit", grant.format("", ""): "mit", grant.format(" other", ""): "mit",
             "GNU or General Public License": "", "permission is hereby granted to copy free of charge": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.labels for row in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))
