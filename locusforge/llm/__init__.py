"""Operators for preparing language-model training text: filtering, de-duplication, search,
tokenisation and redaction, each as a Spark job over whole tables."""
