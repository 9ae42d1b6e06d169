"""DataFrame steps. Unless a docstring says otherwise, each works on batch
and streaming frames alike."""
