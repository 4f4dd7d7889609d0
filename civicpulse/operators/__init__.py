"""DataFrame-to-DataFrame building blocks of the sentiment study."""
