"""DataFrame -> DataFrame operators; each works on batch tables and, where stated, on streams."""
