"""A small synthetic catalog with a source system, a target system and a metamodel for the ETL loader between them."""

from tests.builders import make_dataset, make_element, make_extras, resource, make_rule

RESOURCES = [
    resource("src", "r1"),
    resource("dw", "r2"),
    resource("Loader", "r3", "Custom"),
]
ASSETS = [
    make_dataset("d1", "r1/app/USERS"),
    make_dataset("d2", "r1/app/ORDERS"),
    make_dataset("d3", "r2/USERS"),
    make_dataset("d4", "r2/orders"),
    make_dataset("d5", "r2/ORDERS_HIST"),
    make_dataset("d6", "r1/app2/USERS"),
    make_element("e1", "r1/app/USERS/USER_ID"),
    make_element("e2", "r1/app/USERS/EMAIL"),
    make_element("e3", "r1/app/ORDERS/ORDER_ID"),
    make_element("e4", "r2/USERS/USERID"),
    make_element("e5", "r2/USERS/EMAIL"),
    make_element("e6", "r2/USERS/SRC_EMAIL"),
    make_element("e7", "r2/orders/order_id"),
    make_element("e8", "r2/ORDERS_HIST/ORDER_ID"),
]
ETL_CELLS = {
    "etl_resource": "Loader",
    "etl_path": "Prod/Repl/copy_{s_dataset}",
    "etl_path_types": "etl.Project/etl.Folder/etl.Task",
    "etl_dataset_type": "etl.Run",
    "etl_dataset_name": "copy_{s_dataset} (1)",
    "etl_element_type": "etl.Calc",
    "etl_element_name": "sync_{s_element}",
}
ATTRIBUTES = make_extras(
    ("copy_{s_dataset}:core.description", "Task for {s_dataset}"),
    ("copy_{s_dataset} (1):core.description", 'Run into "{t_dataset}",\nnightly'),
    ("sync_{s_element}:core.description", "{s_dataset}.{s_element}"),
    ("sync_{s_element}:etl.expression", "{s_element} = {t_element}"),
    ("sync_{s_element}:etl.complexity", ""),
    ("note", "anything"),
)
ETL_RULE = make_rule("USERS", "USERS", "{s_element}", extras=ATTRIBUTES, **ETL_CELLS)
MODEL = {
    "package_name": "etl",
    "classes": [
        ("Project", ["etl.Container"]),
        ("Folder", ["etl.Container"]),
        ("Container", ["etl.Base"]),
        ("Calc", ["core.DataElement"]),
    ],
    "associations": [
        ("Flow", "etl.Task", "etl.Run", ["core.DataFlow"]),
        ("BaseToTask", "etl.Base", "etl.Task", ["core.ParentChild"]),
        ("ContainerToFolder", "etl.Container", "etl.Folder", ["core.ParentChild"]),
        ("ProjectToFolder", "etl.Project", "etl.Folder", ["core.ParentChild"]),
        ("FolderToTask", "etl.Folder", "etl.Task", ["core.ParentChild"]),
        ("TaskToRun", "etl.Task", "etl.Run", ["core.ParentChild"]),
        ("RunToField", "etl.Run", "core.DataElement", ["core.ParentChild"]),
    ],
}
TEMPLATE = {
    "class_name": "etl.Calc",
    "header": ["core.externalId", "core.name", "core.description", "Unnamed: 3"],
    "preset_rows": [["spare", "Spare", "", "x"], ["spare", "Spare", None, "y"]],
}
TABLES = {
    "asset_hits": ASSETS,
    "resource_hits": RESOURCES,
    "metamodels": [MODEL],
    "class_templates": [TEMPLATE],
}
