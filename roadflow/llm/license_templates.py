"""Text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. Matching ignores case and punctuation.

    If ``key_phrases`` are given, they must appear in the text and the rest is fuzzy-matched.
    Otherwise, the whole template must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that unambiguously identify a licence.
PHRASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Opening text of the standard notices for well-known licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
        ("GNU Affero General Public License", "version 3"),
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        ("Apache License", "in compliance with the License"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted provided"),
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("Creative Commons Attribution-NonCommercial",),
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("Creative Commons Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation",
        ("GNU Lesser General Public License",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
