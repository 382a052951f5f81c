"""Phrases and notice templates used to detect licences."""

# Phrases matched as exact word sequences, mapped to their licence labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Titles and characteristic sentences of common licence notices, mapped to their licence labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "subject to the terms of the Mozilla Public License": "mpl",
    "All rights reserved": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
