"""Storefront dimension: site ids, receipt prefixes and e-commerce till locations.

These are defaults; every job that uses them takes the mapping as a parameter.
"""

# Web shop store id -> site.
SITE_BY_STORE_ID = {
    1: "kestrel_pe",
    2: "morrow_pe",
    3: "tandem_pe",
    4: "orla_pe",
    5: "velonorte_pe",
    6: "multitienda_pe",
}

# First two characters of an e-commerce receipt -> site that sold it.
SITE_BY_RECEIPT_PREFIX = {
    "EK": "kestrel_pe",
    "EM": "morrow_pe",
    "ET": "tandem_pe",
    "EO": "orla_pe",
    "EV": "velonorte_pe",
}

# Till locations that sell online; the marketplaces are merged into one site.
ECOMMERCE_LOCAL = "ECOMMERCE"
MARKETPLACE_LOCALS = ("MARKETPLACE A", "MARKETPLACE B")
ONLINE_LOCALS = (ECOMMERCE_LOCAL,) + MARKETPLACE_LOCALS
MARKETPLACE_SITE = "marketplace"
