from pollmood.cli import main

main()
