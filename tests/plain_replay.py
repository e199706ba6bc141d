"""Write requests applied one at a time to plain Python tables, used as a test oracle."""

from __future__ import annotations

PARENT = {"posts": ("userId", "users"), "albums": ("userId", "users"), "todos": ("userId", "users"),
          "comments": ("postId", "posts"), "photos": ("albumId", "albums")}


def replay(tables: dict[str, dict[int, dict]], log: list[dict]) -> tuple[dict[int, tuple], list[tuple]]:
    """Apply ``log`` to ``tables`` (rows by id); returns ``(status, id)`` by seq, and all versions.

    A request has ``seq, resource, verb, target_id, fields`` and ``reason``, why its body
    was refused.  A version is ``(table, id, from_seq, to_seq, ended_by, row)``.
    """
    results, versions = {}, []
    since = {(name, i): None for name, rows in tables.items() for i in rows}

    def end(name, i, seq, how):
        versions.append((name, i, since.pop((name, i)), seq, how, dict(tables[name][i])))

    def remove(name, i, seq, how):
        end(name, i, seq, how)
        del tables[name][i]
        for child, (key, parent) in PARENT.items():
            if parent == name:
                for own in [k for k, row in tables[child].items() if row[key] == i]:
                    remove(child, own, seq, "cascade")

    def refused(name, i, row):
        if name == "users" and row["username"] is not None and any(
                k != i and other["username"] == row["username"] for k, other in tables["users"].items()):
            return "conflict"
        if name in PARENT:
            key, parent = PARENT[name]
            if row[key] is not None and row[key] not in tables[parent]:
                return "foreign_key"
        return None

    for r in sorted(log, key=lambda r: r["seq"]):
        name, seq, i = r["resource"], r["seq"], r["target_id"]
        if name not in tables:
            results[seq] = ("unknown_resource", i)
            continue
        if r["verb"] != "DELETE" and r["reason"]:
            results[seq] = (r["reason"], i)
            continue
        own = tables[name]
        if r["verb"] == "POST":
            i = r["fields"].get("id")
            row = r["defaults"] | {k: v for k, v in r["fields"].items() if k != "id"}
            why = "conflict" if i is not None and i in own else refused(name, i, row)
            if not why:
                i = max(own, default=0) + 1 if i is None else i
                own[i], since[name, i] = row, seq
            results[seq] = (why or "inserted", i)
        elif i not in own:
            results[seq] = ("not_found", i)
        elif r["verb"] == "DELETE":
            remove(name, i, seq, "deleted")
            results[seq] = ("deleted", i)
        else:
            before = r["defaults"] if r["verb"] == "PUT" else own[i]
            row = before | {k: v for k, v in r["fields"].items() if k != "id"}
            done = "replaced" if r["verb"] == "PUT" else "patched"
            why = refused(name, i, row)
            if not why:
                end(name, i, seq, done)
                own[i], since[name, i] = row, seq
            results[seq] = (why or done, i)
    versions += [(name, i, since[name, i], None, None, row) for name, rows in tables.items() for i, row in rows.items()]
    return results, versions
