"""License notice templates matched by the license scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice that identifies a license. Fuzzy matches are allowed but must contain all ``required`` words.

    A ``base`` phrase must match exactly and is reported at every occurrence, even inside a longer notice.
    """

    label: str
    text: str
    required: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        """The words of the notice, tokenized the same way as documents."""
        return re.findall(LICENSE_WORD, self.text.encode().lower().decode())


def _build_gnu_templates(label: str, variant: str) -> list[Template]:
    title = f"GNU {variant} Public License"
    required = variant.lower()
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        "the Free Software Foundation"
    )
    return [
        Template(label, f"licensed under the {title}", required),
        Template(label, header, required),
    ]


def _build_creative_commons_templates(label: str, terms: str) -> list[Template]:
    title = f"Creative Commons Attribution {terms}"
    return [
        Template(label, f"licensed under {label} 4.0", label.replace("-", " ")),
        Template(
            label, f"licensed under a {title} 4.0 International License", title.lower()
        ),
    ]


# Short phrases, and the standard notices and opening clauses of common public licenses.
TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", "apache 2"),
    Template("mit", "under the MIT License", "mit license"),
    Template("mit", "SPDX-License-Identifier: MIT", "mit"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD", "bsd"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl-2.0",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Template("cc0", "CC0 1.0 Universal", "cc0"),
    Template(
        "gfdl", "under the terms of the GNU Free Documentation License", "documentation"
    ),
    *_build_gnu_templates("gpl", "General"),
    *_build_gnu_templates("lgpl", "Lesser General"),
    *_build_gnu_templates("agpl", "Affero General"),
    *_build_creative_commons_templates("cc-by", ""),
    *_build_creative_commons_templates("cc-by-sa", "ShareAlike"),
    *_build_creative_commons_templates("cc-by-nd", "NoDerivatives"),
    *_build_creative_commons_templates("cc-by-nc", "NonCommercial"),
    *_build_creative_commons_templates("cc-by-nc-sa", "NonCommercial ShareAlike"),
    *_build_creative_commons_templates("cc-by-nc-nd", "NonCommercial NoDerivatives"),
)
