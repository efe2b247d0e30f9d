"""Licence templates taken from public licences and their standard notices.

Braces mark the key phrases that a passage must contain to match the licence.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Templates that match on the licence name alone.
NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

_GNU_NOTICE = (
    "This program is free software: you can {{redistribute it}} and/or modify it under the terms of the {{GNU {name}}} "
    "as published by the Free Software Foundation"
)
_GNU_NAMES = {
    "gpl": "General Public License",
    "lgpl": "Lesser General Public License",
    "agpl": "Affero General Public License",
}
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template(
        "apache",
        "Licensed to the {Apache Software Foundation} (ASF) under one or more {contributor license agreements}",
    ),
    Template(
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} "
        "{is hereby granted}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("mpl", "{Mozilla Public License}"),
    Template("epl", "{Eclipse Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("lgpl", "{Lesser General Public License}"),
    Template("agpl", "{Affero General Public License}"),
    *(
        Template(label, _GNU_NOTICE.format(name=name))
        for label, name in _GNU_NAMES.items()
    ),
    *(
        Template(f"cc-{code}", f"{{CC {code} {version}}}")
        for code in _CREATIVE_COMMONS_TERMS
        for version in ("3.0", "4.0")
    ),
    *(
        Template(f"cc-{code}", f"{{Creative Commons {terms} 4.0}}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    Template("cc0", "{CC0 1.0}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)
