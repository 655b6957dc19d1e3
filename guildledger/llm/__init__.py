"""Jobs that prepare chat and document text for training language models."""
