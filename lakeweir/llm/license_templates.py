"""Default licence name and notice templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a licence.

    A notice has ``key_phrases``, all of which must appear near a match; its other words may vary. A template
    without key phrases must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three licence families counted in every report.
BASE_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Additional names and SPDX tags of well-known licences.
OTHER_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Grant clauses from standard licence texts and file headers.
NOTICES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("Apache", "except in compliance"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("including commercial applications", "redistribute it freely"),
    ),
)

TEMPLATES = (*BASE_NAMES, *OTHER_NAMES, *NOTICES)
