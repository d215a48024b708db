"""A transport for the paged-feed source that serves pages from files instead of HTTP.

The folder holds one file per request, named `<day>_<offset>.csv`; a missing
file is an empty page, and a file `<day>_<offset>.status` overrides the status. Every request is
appended to `requests.log` in the folder.
"""

import os


def serve(url: str, params: dict, timeout: float) -> tuple[int, str]:
    day = params["daterecorded"][:10]
    with open(os.path.join(url, "requests.log"), "a") as log:
        log.write(f"{day} {params['$offset']}\n")
    stem = os.path.join(url, f"{day}_{params['$offset']}")
    status = 200
    if os.path.exists(stem + ".status"):
        with open(stem + ".status") as f:
            status = int(f.read().strip())
    if not os.path.exists(stem + ".csv"):
        return status, ""
    with open(stem + ".csv") as f:
        return status, f.read()
