"""DataFrame-to-DataFrame transformations.

Operators never modify stored tables. Most are lazy, but those that reuse an intermediate result or need its size
materialize it eagerly and keep it in the shared checkpoint directory until the application ends.
"""
