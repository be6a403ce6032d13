"""DataFrame transformations and the models they fit and apply.

Most take *readings*: rows with a ``features`` array and usually an ``activity`` label. Any other
columns pass through.
"""
