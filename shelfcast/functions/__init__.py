"""Spark SQL expression builders. They take and return SQL strings and use only built-in functions.

A SQL string is sent to the JVM in one call, whereas the equivalent ``Column`` expression needs
several calls per operator. This saves thousands of calls on the wide feature plans.
"""
