"""Reading stored tables and topics, decoding messages, encoding and writing outputs."""
