"""Jobs, the resumable pipeline and the named queries built from the operators."""
