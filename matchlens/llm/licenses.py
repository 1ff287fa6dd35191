"""Recognize licences by the sentences that state them.

Text is cut into sentences, each is normalized and matched to a known licence
sentence, and the sequence of the sentences' identifiers is matched against
rules in order of priority.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier of a licence sentence, and the pattern of the normalized sentence.
SENTENCES = {
    "apache-2": r"licensed under the apache license,? ?(version )?2(\.0)?",
    "apache-any": r"licensed under the apache license",
    "mit": r"(licensed|released|distributed|available) under the (terms of the )?(mit|expat) licen[cs]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-notice": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products",
    "bsd": r"(licensed|released|distributed|available) under the (terms of the )?(modified |new |simplified )?bsd licen[cs]e",
    "gpl-3": r"gnu general public license,? ?(as published by the free software foundation[,;]? )?(either )?(version|v) ?3",
    "gpl-2": r"gnu general public license,? ?(as published by the free software foundation[,;]? )?(either )?(version|v) ?2",
    "gpl-any": r"gnu general public license",
    "lgpl": r"gnu (lesser|library) general public license",
    "agpl": r"gnu affero general public license",
    "later": r"or (\(at your option\) )?any later version",
    "mpl-2": r"mozilla public license,? ?(version|v\.?) ?2",
    "cc-by-nc-sa": r"(creative commons attribution-?noncommercial-?sharealike|cc[ -]by-nc-sa)( [a-z]+)?[ -]?4",
    "cc-by-nc-nd": r"(creative commons attribution-?noncommercial-?noderiv(ative)?s|cc[ -]by-nc-nd)( [a-z]+)?[ -]?4",
    "cc-by-nd": r"(creative commons attribution-?noderiv(ative)?s|cc[ -]by-nd)( [a-z]+)?[ -]?4",
    "cc-by-nc": r"(creative commons attribution-?noncommercial|cc by-nc)( [a-z]+)? ?4",
    "cc-by-sa": r"(creative commons attribution-?sharealike|cc by-sa)( [a-z]+)? ?4",
    "cc-by": r"(creative commons attribution|cc by) ?4",
    "cc0": r"(cc0|creative commons zero)",
    "no-warranty": r"provided \"?as is\"?,? without warranty",
    "rights": r"all rights reserved",
}

# Licence, and the identifiers that stand for it after "SPDX-License-Identifier:".
SPDX = {
    "MIT": r"mit", "Apache-2.0": r"apache-2\.0", "BSD-3-Clause": r"bsd-3-clause", "BSD-2-Clause": r"bsd-2-clause",
    "AGPL-3.0": r"agpl-3\.0(-only|-or-later|\+)?", "LGPL": r"lgpl-[23]\.[01](-only|-or-later|\+)?",
    "GPL-3.0-or-later": r"gpl-3\.0(-or-later|\+)", "GPL-3.0": r"gpl-3\.0(-only)?",
    "GPL-2.0-or-later": r"gpl-2\.0(-or-later|\+)", "GPL-2.0": r"gpl-2\.0(-only)?", "MPL-2.0": r"mpl-2\.0",
    "CC-BY-NC-SA-4.0": r"cc-by-nc-sa-4\.0", "CC-BY-NC-ND-4.0": r"cc-by-nc-nd-4\.0", "CC-BY-ND-4.0": r"cc-by-nd-4\.0",
    "CC-BY-NC-4.0": r"cc-by-nc-4\.0", "CC-BY-SA-4.0": r"cc-by-sa-4\.0", "CC-BY-4.0": r"cc-by-4\.0", "CC0-1.0": r"cc0-1\.0",
}
# The identifier may follow others that "or", "and" or "with" join to it.
SPDX_LINE = r"spdx-license-identifier: ?\(*([a-z0-9.+-]+\)* (or|and|with) \(*)*{}(?![a-z0-9+-]|\.[a-z0-9])"

# Licence, and the sequence of sentences that grants it; "*" stands for any sentences between.
# Rules are tried in this order, and a sentence serves the first rule that it matches.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "*", "bsd-notice", "*", "bsd-binary", "*", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "*", "bsd-notice", "*", "bsd-binary")),
    ("AGPL-3.0", ("agpl",)),
    ("LGPL", ("lgpl",)),
    ("GPL-3.0-or-later", ("gpl-3", "later")),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0-or-later", ("gpl-2", "later")),
    ("GPL-2.0", ("gpl-2",)),
    ("GPL", ("gpl-any",)),
    ("Apache-2.0", ("apache-2",)),
    ("Apache", ("apache-any",)),
    ("MIT", ("mit-grant", "*", "no-warranty")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit",)),
    ("BSD", ("bsd",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    *((name, ("spdx-" + name.lower(),)) for name in SPDX),
    ("Proprietary", ("rights",)),
)
HINT = "licen|gnu |permission|redistribut|creative commons|cc[ -]by|cc0|as is|as-is|rights reserved|later version|endorse"


def sentences(text: Column) -> Column:
    """Normalized sentences that could speak of a licence, in order.

    Comment marks and repeated white space go, letters become lower case.  A
    sentence ends at ``.``, ``;``, ``!`` or ``?`` before white space, or at an empty
    line, but not between a licence and its version ("v. 2.0", "; either version 2").
    """
    plain = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    plain = F.regexp_replace(plain, r"(?m)^[ \t]*(//+|#+|\*+|/\*+|--+|;+)[ \t]*", "")
    cut = F.split(plain, r"(?<=[.!?])(?<!\bv\.)\s+|(?<=;)\s++(?!(?:either\s+)?version\s)|\n\s*\n")
    return F.transform(F.filter(cut, lambda part: part.rlike(HINT)), lambda part: F.trim(F.regexp_replace(part, r"\s+", " ")))


def sentence_id(sentence: Column) -> Column:
    """Identifiers of the licence sentences that a normalized sentence states, each followed by a space."""
    found = F.lit("")
    stated = []
    for name, pattern in SENTENCES.items():
        wider = {"apache-any": ["apache-2"], "gpl-any": ["gpl-3", "gpl-2"]}.get(name, [])
        match = sentence.rlike(pattern)
        for narrow in wider:
            match = match & ~sentence.rlike(SENTENCES[narrow])
        stated.append(F.when(match, F.lit(name + " ")).otherwise(found))
    named = F.concat(*[F.when(sentence.rlike(SPDX_LINE.format(f"({pattern})")), F.lit(f"spdx-{name.lower()} ")).otherwise(found)
                       for name, pattern in SPDX.items()])
    return F.concat(*stated, F.when(sentence.contains("spdx-license-identifier"), named).otherwise(found))


def license_scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` (known licence sentences in order) and ``licenses`` (the rules they meet, in rule order).

    Every whole text is read and every row stays.  Null and empty texts, and
    texts without a licence sentence, get empty arrays.  Existing columns of
    these names are replaced.
    """
    plain = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    line = F.when(plain.rlike(HINT), F.array_join(F.transform(sentences(F.col(text)), sentence_id), "")).otherwise("")
    scanned = df.withColumn("sentence_ids", F.concat(F.lit(" "), line))
    rest, granted = F.col("sentence_ids"), []
    for number, (name, steps) in enumerate(RULES):
        pattern = " " + " ".join(steps).replace(" * ", " (?:\\S+ )*?") + " "
        granted.append((f"_rule_{number}", name, pattern))
    # Each rule takes its sentences out, so that later rules see only what is left.
    for column, _, pattern in granted:
        scanned = scanned.withColumn(column, rest.rlike(pattern)).withColumn(
            "_rest", F.when(F.col(column), F.regexp_replace(rest, pattern, "  ")).otherwise(rest))
        rest = F.col("_rest")
    names = F.array_compact(F.array(*[F.when(F.col(column), F.lit(name)) for column, name, _ in granted]))
    # A notice that names its version goes on to mention the licence without it.
    names = F.when(F.exists(names, lambda name: name.startswith("GPL-")), F.array_remove(names, "GPL")).otherwise(names)
    return (scanned.withColumn("licenses", F.array_distinct(names))
            .withColumn("sentence_ids", F.filter(F.split("sentence_ids", " "), lambda part: part != ""))
            .drop("_rest", *[column for column, _, _ in granted]))
