"""Finding licence notices in texts by their sentences and the order of these."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.tables import table

#: Sentences of public licences and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "mit-library": "This library is licensed under the MIT License.",
    "mit-software": "This software is licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}

#: Licences that a text may name by tag, as in ``SPDX-License-Identifier: MIT``.
TAGGED = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
_TAG = "SPDX-License-Identifier"
SENTENCES |= {f"tag-{name}": f"{_TAG} {name}" for name in TAGGED}

#: Rules: a licence, and the sentences that show it, in this order; other known sentences may lie between.
RULES = [
    *((name, [f"tag-{name}"]) for name in TAGGED),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-long", "apache-use"]),
    ("MIT", ["mit-notice"]),
    *(("MIT", [notice]) for notice in ("mit-licensed", "mit-project", "mit-library", "mit-software")),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MPL-2.0", ["mpl-terms", "mpl-copy"]),
    ("ISC", ["isc-grant"]),
    ("LGPL-3.0", ["gpl-free", "lgpl-terms", "gpl-warranty"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl-free", "gpl-terms", "gpl-warranty"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
]

#: White space behind a full stop, colon or similar mark, where one sentence ends and the next begins.
_SENTENCE_ENDS = r"(?<=[.!?:;])\s+"
#: What may lie between two words of a sentence once only words and line ends are left: a space or one line end, but no blank line.
_BETWEEN_WORDS = r"(?: \n? ?|\n ?)"


def _words(sentence: str) -> str:
    """A sentence in lower case, with its letters and digits alone and one space between words."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def licence_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text of ``docs`` names or quotes.

    Returns one row per input row: ``id_col``, ``sentences`` (identifiers of
    the known licence sentences, in the order of the text) and ``licences``
    (each licence of which a rule's sentences occur in order, by name). A
    sentence shows one licence only: rules with more sentences come first and
    use theirs up. Case,
    punctuation and list marks do not matter. A known sentence begins and ends
    where a sentence or a line does, and may run over several lines, but not
    over a blank line or one that holds only marks, as in comments. Both lists
    are empty for null and empty texts. Other columns are not read.

    All is found by expressions over the row, so nothing is shuffled.
    """
    names = {_words(sentence): name for name, sentence in SENTENCES.items()}
    # Longest first, as one sentence may begin with another.
    known = "|".join(s.replace(" ", _BETWEEN_WORDS) for s in sorted(names, key=len, reverse=True))
    by_sentence = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    lower = F.replace(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), F.lit(f"{_TAG.lower()}:"), F.lit(f"{_TAG.lower()} "))
    text = F.regexp_replace(lower, _SENTENCE_ENDS, "\n\n")
    lines = F.concat(F.lit("\n"), F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"))
    found = F.regexp_extract_all(lines, F.lit(rf"\n ?({known})(?= ?\n)"), F.lit(1))
    sentences = F.transform(found, lambda s: F.element_at(by_sentence, F.regexp_replace(s, r"\s+", " ")))

    left, named = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")), []
    for licence, rule in sorted(RULES, key=lambda rule: -len(rule[1])):
        pattern = "((?: [^ ]+ )*?)".join(f" {re.escape(s)} " for s in rule)
        named.append(F.when(left.rlike(pattern), F.lit(licence)))
        if len(rule) > 1:
            left = F.regexp_replace(left, pattern, "".join(f"${k}" for k in range(1, len(rule))))
    licences = F.when(F.size("sentences") == 0, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))))
    return docs.select(F.col(id_col), sentences.alias("sentences")).withColumn("licences", licences)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return licence_scan(table(spark, data_dir, "documents"))
