"""Find the licence of every source file by the TF-IDF weight of known wordings, or from the nearest directory above it.

A notice has a licence if it holds nearly all the weight of one of its wordings; names, years and other words around it don't
count against it, however rare they are. A file without a notice of its own inherits from the nearest ancestor directory that
holds a licence file. Everything is column expressions and SQL operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch

#: Licence name to the wordings of its usual notices, and to the titles and first sentences of its full text.
TEMPLATES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD-3-Clause": ["BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: A line that belongs to a notice has one of these.
NOTICE = r"(?i)licen[cs]e|copyright|redistribution|permission is hereby|source code form"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.][a-z]+)?$"
#: The share of a wording's weight from which a notice counts as that of its licence.
SIMILARITY = 0.8


def terms(text: Column | str) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "), " "), "")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The licence of each file.

    ``files`` has ``file_id``, ``path`` (parts joined by ``/``) and ``text``; other columns are ignored. Returns ``file_id``,
    ``path``, ``license``, ``similarity`` (the share of the wording's weight that the own notice holds) and ``inherited_from``, the directory whose licence file
    decides where the file has no notice of its own. Of several licences, the first one named counts. All three are null where nothing is found. Null texts have no notice and
    null paths inherit nothing. Repeated rows come back as often as they came.
    """
    spark = files.sparkSession
    lines = F.split("text", "\n")
    # notices are wrapped, so each line is read with the next one
    wrapped = F.transform(lines, lambda line, at: F.when(line.rlike(NOTICE), terms(F.concat_ws(" ", line, F.get(lines, at + 1)))))
    notices = F.when(F.col("text").rlike(NOTICE), F.filter(wrapped, lambda found: found.isNotNull()))
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    scanned = files.select(F.monotonically_increasing_id().alias("row"), "file_id", "path", folder.alias("folder"), notices.alias("notices"))
    scanned = Scratch(spark, "licenses").keep(scanned, "scanned")
    notices = scanned.select("row", F.posexplode("notices").alias("at", "terms")).select("row", "at", F.array_distinct("terms").alias("terms"))
    wordings = [(name, f"{name}#{k}", wording) for name, known in templates.items() for k, wording in enumerate(known)]
    words = spark.createDataFrame(wordings, "license string, template string, wording string").select("license", "template", F.explode(F.array_distinct(terms("wording"))).alias("term"))
    total = notices.agg(F.count("*").alias("notices"))
    used = notices.select("row", "at", F.explode("terms").alias("term"))
    seen = used.join(F.broadcast(words.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("held"))
    weight = F.log(1 + F.col("notices") / F.coalesce("held", F.lit(1))) ** 2
    weighted = words.join(F.broadcast(seen), "term", "left").crossJoin(F.broadcast(total)).withColumn("weight", weight)
    whole = weighted.groupBy("template").agg(F.sum("weight").alias("whole"))
    weighted = weighted.join(F.broadcast(whole), "template").select("term", "license", "template", "weight", "whole")
    matches = used.join(F.broadcast(weighted), "term").groupBy("row", "at", "license", "template").agg(F.sum("weight").alias("weight"), F.first("whole").alias("whole"))
    # rounded, so that the order of a sum decides no tie
    matches = matches.withColumn("similarity", F.round(F.col("weight") / F.col("whole"), 9)).where(F.col("similarity") >= SIMILARITY)
    best = matches.groupBy("row").agg(F.max(F.struct(-F.col("at"), "weight", "similarity", "license")).alias("best"))
    own = best.select("row", F.col("best.license").alias("own"), "best.similarity")
    judged = scanned.drop("notices").join(own, "row", "left")
    # a licence file decides for its directory and all below it that have none
    holders = judged.where(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy("folder").agg(F.max(F.struct("similarity", "own")).getField("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    folders = judged.where("own is null and folder is not null").select("folder").distinct()
    near = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(holders.withColumnRenamed("folder", "above"), "above")
    near = near.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near"))
    inherited = judged.join(near, "folder", "left")
    from_above = F.when(F.col("own").isNull(), F.col("near.above"))
    return inherited.select("file_id", "path", F.coalesce("own", "near.given").alias("license"), "similarity", from_above.alias("inherited_from"))
