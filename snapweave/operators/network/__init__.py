"""Algorithms on the network of nodes that share groups, such as actors in films.

Most take ``memberships``, one row per ``node`` and group, and pass values from nodes to groups
and back. That is linear in the memberships, where the links themselves are quadratic in the size
of a group.

They run jobs when called. Each pass of a loop is written to scratch storage, so plans stay short
and a lost executor costs at most a part of one pass.
"""
