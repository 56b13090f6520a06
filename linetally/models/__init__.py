"""Models of client behaviour.

Each job saves its fitted model under ``output_dir/model`` and scores with the saved copy. Predictive
jobs also write their ``scores`` and a ``quality`` report evaluated on the held-out clients.
"""
